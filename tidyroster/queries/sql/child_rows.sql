SELECT 'user_roles' AS table_name, id, user_id, role AS label, created_at FROM user_roles
UNION ALL SELECT 'user_divisions', * FROM user_divisions
UNION ALL SELECT 'user_logs', * FROM user_logs
