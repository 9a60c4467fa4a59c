SELECT * FROM user_roles
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM user_roles) + row_number() OVER (ORDER BY id),
    id,
    'user',
    TIMESTAMP '2025-01-01'
FROM users
WHERE NOT EXISTS (FROM user_roles WHERE user_id = users.id AND trim(role, ' ') != '')
