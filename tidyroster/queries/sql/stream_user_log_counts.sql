SELECT
    user_id,
    count(id) AS log_count,
    min(created_at) AS first_log_at,
    max(created_at) AS last_log_at,
    last(action ORDER BY created_at, id) FILTER (created_at IS NOT NULL) AS last_action
FROM user_logs
WHERE user_id IS NOT NULL
GROUP BY user_id
