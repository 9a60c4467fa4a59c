SELECT
    users.id,
    username,
    min(user_roles.created_at) AS admin_since,
    (
        SELECT max(created_at) FROM user_logs
        WHERE user_id = users.id AND created_at < '2025-01-01'
    ) AS last_log_at
FROM users JOIN user_roles ON user_id = users.id
WHERE lower(trim(role, ' ')) = 'admin' AND NOT EXISTS (
    FROM user_logs
    WHERE user_id = users.id AND created_at >= '2024-10-03' AND created_at < '2025-01-01'
)
GROUP BY users.id, username
