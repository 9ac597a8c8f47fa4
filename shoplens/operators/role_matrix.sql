-- One row per role with its dept, platform and shop scope values sorted and comma-joined.
SELECT r.role_id, r.role_code, r.role_name,
  COALESCE((SELECT string_agg(DISTINCT scope_value, ',' ORDER BY scope_value) FROM role_scopes s
            WHERE s.role_id = r.role_id AND scope_type = 'dept'), '') AS depts,
  COALESCE((SELECT string_agg(DISTINCT scope_value, ',' ORDER BY scope_value) FROM role_scopes s
            WHERE s.role_id = r.role_id AND scope_type = 'platform'), '') AS platforms,
  COALESCE((SELECT string_agg(DISTINCT scope_value, ',' ORDER BY scope_value) FROM role_scopes s
            WHERE s.role_id = r.role_id AND scope_type = 'shop'), '') AS shops
FROM access_roles r
