-- Every account with its role names ordered by role id, null without roles.
SELECT u.user_id, u.username, u.display_name, u.is_active,
       (SELECT string_agg(r.role_name, ' / ' ORDER BY r.role_id) FROM staff_role_links l
        JOIN access_roles r ON r.role_id = l.role_id WHERE l.user_id = u.user_id) AS role_names
FROM staff_accounts u
