-- Permissions and data scope of every active user, from roles and role scopes.
WITH ur AS (SELECT l.user_id, r.role_id, r.role_code, r.permissions FROM staff_role_links l
            JOIN access_roles r ON r.role_id = l.role_id),
perm AS (SELECT user_id, list_sort(list_distinct(list(p))) AS permissions FROM (
           SELECT user_id, trim(unnest(string_split(permissions, ','))) AS p FROM ur
           UNION ALL SELECT user_id, 'admin' FROM ur WHERE role_code = 'admin') WHERE p <> '' GROUP BY 1),
adm AS (SELECT user_id, bool_or(role_code = 'admin') AS is_admin FROM ur GROUP BY 1),
sc AS (SELECT ur.user_id, s.scope_type, s.scope_value FROM ur JOIN role_scopes s ON s.role_id = ur.role_id),
flags AS (SELECT u.user_id, u.username, COALESCE(perm.permissions, []) AS permissions,
  COALESCE(adm.is_admin, false) OR EXISTS (SELECT 1 FROM sc WHERE sc.user_id = u.user_id AND scope_type = 'dept' AND scope_value = '*') AS all_dept,
  COALESCE(adm.is_admin, false) OR EXISTS (SELECT 1 FROM sc WHERE sc.user_id = u.user_id AND scope_type = 'platform' AND scope_value = '*') AS all_platform,
  COALESCE(adm.is_admin, false) OR EXISTS (SELECT 1 FROM sc WHERE sc.user_id = u.user_id AND scope_type = 'shop' AND scope_value = '*') AS all_shop,
  COALESCE((SELECT list_sort(list_distinct(list(scope_value))) FROM sc WHERE sc.user_id = u.user_id AND scope_type = 'dept' AND scope_value <> '*'), []) AS d,
  COALESCE((SELECT list_sort(list_distinct(list(scope_value))) FROM sc WHERE sc.user_id = u.user_id AND scope_type = 'platform' AND scope_value <> '*'), []) AS p,
  COALESCE((SELECT list_sort(list_distinct(list(scope_value))) FROM sc WHERE sc.user_id = u.user_id AND scope_type = 'shop' AND scope_value <> '*'), []) AS s
  FROM staff_accounts u LEFT JOIN perm USING (user_id) LEFT JOIN adm USING (user_id) WHERE u.is_active)
SELECT user_id, username, permissions,
       all_dept, CASE WHEN all_dept THEN [] ELSE d END AS depts,
       all_platform, CASE WHEN all_platform THEN [] ELSE p END AS platforms,
       all_shop, CASE WHEN all_shop THEN [] ELSE s END AS shops,
       (NOT all_dept AND len(d) = 0) OR (NOT all_platform AND len(p) = 0) OR (NOT all_shop AND len(s) = 0) AS sees_nothing
FROM flags
