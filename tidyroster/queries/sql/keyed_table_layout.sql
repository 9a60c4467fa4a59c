-- uses: declared_columns, clean_cells
WITH probe AS (
    SELECT u.id, auth_id, username, email
    FROM clean_users u LEFT JOIN clean_auth a ON a.id = auth_id WHERE u.id = 1001
),
probes(table_name, column_name, wanted) AS (
    SELECT 'auth', 'email', (SELECT email FROM probe)
    UNION ALL SELECT 'users', 'auth_id', (SELECT auth_id::VARCHAR FROM probe)
    UNION ALL SELECT 'users', 'username', (SELECT username FROM probe)
    UNION ALL SELECT 'user_divisions', 'division_name', 'Tech'
    UNION ALL
    SELECT table_name, column_name, (SELECT id::VARCHAR FROM probe)
    FROM declared_columns WHERE column_name = 'user_id'
)
SELECT
    table_name,
    column_name,
    count(row_id) AS row_count,
    count(row_id) FILTER (cell = wanted) AS match_count
FROM probes LEFT JOIN clean_cells USING (table_name, column_name)
GROUP BY ALL
