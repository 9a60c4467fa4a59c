-- uses: timely_changes
WITH events AS (
    SELECT 0 AS origin, id AS user_id, 'insert' AS change_type, * EXCLUDE (id) FROM users
    UNION ALL BY NAME
    SELECT 1 AS origin, * FROM timely_changes
)
SELECT
    user_id,
    count(*) FILTER (change_type != 'delete') OVER timeline AS version,
    username,
    full_name,
    phone_number,
    address,
    updated_at AS valid_from,
    lead(updated_at) OVER timeline AS valid_to,
    lead(origin) OVER timeline IS NULL AS is_current
FROM events
WINDOW timeline AS (PARTITION BY user_id ORDER BY origin, updated_at, change_id)
QUALIFY change_type != 'delete'
