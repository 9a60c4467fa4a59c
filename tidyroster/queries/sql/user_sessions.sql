WITH entries AS (
    SELECT user_id, created_at FROM user_logs WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
starts AS (
    SELECT user_id, created_at AS session_start FROM entries
    QUALIFY coalesce(
        created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)
            > INTERVAL 30 MINUTE,
        true
    )
)
SELECT entries.user_id, session_start, max(created_at) AS session_end, count(*) AS log_count
FROM entries ASOF JOIN starts ON entries.user_id = starts.user_id AND created_at >= session_start
GROUP BY ALL
