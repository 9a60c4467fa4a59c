-- uses: child_rows
SELECT
    'users' AS table_name, users.id, users.created_at, auth_id AS parent_id,
    auth.id IS NOT NULL AS has_parent, auth.created_at AS parent_created_at
FROM users LEFT JOIN auth ON auth.id = auth_id
UNION ALL
SELECT table_name, child.id, child.created_at, user_id, users.id IS NOT NULL, users.created_at
FROM child_rows child LEFT JOIN users ON users.id = user_id
