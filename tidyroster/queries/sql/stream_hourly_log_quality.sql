SELECT
    date_trunc('hour', entry.created_at) AS hour_start,
    count(*) AS total_rows,
    count(*) FILTER (coalesce(trim(action, ' '), '') = '') AS blank_action,
    count(*) - count(user_id) AS null_user,
    count(user_id) - count(users.id) AS unknown_user
FROM user_logs entry LEFT JOIN users ON users.id = user_id
WHERE entry.created_at IS NOT NULL
GROUP BY ALL
