-- uses: parent_links
WITH times(table_name, id, created_at, updated_at) AS (
    SELECT 'auth', id, created_at, updated_at FROM auth
    UNION ALL SELECT 'users', id, created_at, updated_at FROM users
    UNION ALL SELECT table_name, id, created_at, NULL FROM child_rows
)
SELECT table_name, id, 'missing_created_at' AS problem FROM times WHERE created_at IS NULL
UNION ALL
SELECT table_name, id, 'in_future' FROM times WHERE greatest(created_at, updated_at) > '2025-01-01'
UNION ALL
SELECT table_name, id, 'updated_before_created' FROM times WHERE updated_at < created_at
UNION ALL
SELECT table_name, id, 'before_parent' FROM parent_links WHERE created_at < parent_created_at
