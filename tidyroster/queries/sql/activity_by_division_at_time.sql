-- uses: division_moves
SELECT
    strftime(entry.created_at, '%Y-%m') AS log_month,
    coalesce(division_name, '') AS division_name,
    count(entry.id) AS log_count,
    count(DISTINCT entry.user_id) AS user_count
FROM user_logs entry
ASOF LEFT JOIN division_moves move
    ON entry.user_id = move.user_id AND entry.created_at >= move.created_at
WHERE entry.created_at IS NOT NULL
GROUP BY 1, 2
