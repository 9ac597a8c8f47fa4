-- Presence, scope rows, '*' types and active accounts of the four seed roles.
WITH s(role_code) AS (VALUES ('admin'), ('importer'), ('analyst'), ('viewer'))
SELECT s.role_code, r.role_id IS NOT NULL AS present,
       (SELECT COUNT(*) FROM role_scopes x WHERE x.role_id = r.role_id) AS scope_rows,
       (SELECT COUNT(DISTINCT scope_type) FROM role_scopes x WHERE x.role_id = r.role_id AND scope_value = '*') AS star_types,
       (SELECT COUNT(DISTINCT l.user_id) FROM staff_role_links l JOIN staff_accounts u ON u.user_id = l.user_id
        WHERE l.role_id = r.role_id AND u.is_active) AS active_users
FROM s LEFT JOIN access_roles r ON r.role_code = s.role_code
