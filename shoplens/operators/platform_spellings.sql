-- Platforms written in more than one letter case, one row per spelling.
WITH s AS (SELECT lower(platform) AS platform_key, platform, COUNT(*) AS lines, MIN(ship_time) AS first_ship_time,
                  MAX(ship_time) AS last_ship_time FROM order_lines GROUP BY 1, 2)
SELECT * FROM s WHERE platform_key IN (SELECT platform_key FROM s GROUP BY 1 HAVING COUNT(*) >= 2)
