-- uses: child_rows
SELECT
    users.id,
    count(*) FILTER (table_name = 'user_logs') AS log_count,
    count(*) FILTER (table_name = 'user_roles') AS role_count,
    count(*) FILTER (table_name = 'user_divisions') AS division_count
FROM users LEFT JOIN child_rows ON user_id = users.id
GROUP BY ALL
