FROM (
    SELECT 'auth' AS table_name, id AS row_id, columns(*)::VARCHAR FROM auth
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (table_name, row_id))))
UNION ALL FROM (
    SELECT 'users' AS table_name, id AS row_id, columns(*)::VARCHAR FROM users
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (table_name, row_id))))
UNION ALL FROM (
    SELECT 'user_roles' AS table_name, id AS row_id, columns(*)::VARCHAR FROM user_roles
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (table_name, row_id))))
UNION ALL FROM (
    SELECT 'user_divisions' AS table_name, id AS row_id, columns(*)::VARCHAR FROM user_divisions
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (table_name, row_id))))
UNION ALL FROM (
    SELECT 'user_logs' AS table_name, id AS row_id, columns(*)::VARCHAR FROM user_logs
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (table_name, row_id))))
