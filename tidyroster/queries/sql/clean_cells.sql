-- uses: clean_auth, clean_users, clean_roles, clean_divisions, clean_logs
FROM (
    SELECT 'auth' AS table_name, id AS row_id, columns(*)::VARCHAR FROM clean_auth
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (table_name, row_id))))
UNION ALL FROM (
    SELECT 'users' AS table_name, id AS row_id, columns(*)::VARCHAR FROM clean_users
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (table_name, row_id))))
UNION ALL FROM (
    SELECT 'user_roles' AS table_name, id AS row_id, columns(*)::VARCHAR FROM clean_roles
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (table_name, row_id))))
UNION ALL FROM (
    SELECT 'user_divisions' AS table_name, id AS row_id, columns(*)::VARCHAR FROM clean_divisions
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (table_name, row_id))))
UNION ALL FROM (
    SELECT 'user_logs' AS table_name, id AS row_id, columns(*)::VARCHAR FROM clean_logs
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (table_name, row_id))))
