SELECT
    coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS log_month,
    count(id) AS row_count,
    count(DISTINCT user_id) AS user_count,
    min(id) AS min_id,
    max(id) AS max_id
FROM user_logs
GROUP BY ALL
