-- uses: clean_tables
SELECT
    'Data Cleaning Summary' AS report_title,
    max(row_count) FILTER (table_name = 'users') AS total_users,
    max(row_count) FILTER (table_name = 'auth') AS total_auth_records,
    max(row_count) FILTER (table_name = 'user_roles') AS total_roles,
    max(row_count) FILTER (table_name = 'user_divisions') AS total_divisions,
    max(row_count) FILTER (table_name = 'user_logs') AS total_logs,
    TIMESTAMP '2025-01-01' AS report_generated_at
FROM clean_tables
