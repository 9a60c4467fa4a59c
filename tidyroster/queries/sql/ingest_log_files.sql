WITH split AS (
    SELECT line_id, regexp_extract(
        line_text || ',', '\A' || repeat('("(?:[^"]|"")*"|[^",]*),', 4) || '\z',
        ['id', 'user_id', 'action', 'created_at']
    ) AS fields
    FROM log_lines
),
texts AS (
    SELECT line_id, list_transform(
        [fields.id, fields.user_id, fields.action, fields.created_at],
        lambda field: if(prefix(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
    ) AS field
    FROM split
),
typed AS (
    SELECT
        *,
        try_cast(regexp_extract(field[1], '\A-?\d+\z') AS BIGINT) AS id,
        try_cast(regexp_extract(field[2], '\A-?\d+\z') AS BIGINT) AS user_id,
        field[3] AS action,
        try_cast(regexp_extract(
            field[4], '\A\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?\z'
        ) AS TIMESTAMP) AS created_at
    FROM texts
),
sound AS (
    SELECT * FROM typed
    WHERE id IS NOT NULL
        AND (user_id IS NOT NULL OR field[2] IS NULL)
        AND (year(created_at) > 0 OR field[4] IS NULL)
)
SELECT
    line_id,
    CASE
        WHEN id IS NULL THEN 'malformed'
        WHEN id IN (SELECT id FROM user_logs) THEN 'already_loaded'
        WHEN row_number() OVER (PARTITION BY id ORDER BY line_id) > 1 THEN 'repeated'
        ELSE 'inserted'
    END AS outcome,
    id, user_id, action, created_at
FROM log_lines LEFT JOIN sound USING (line_id)
