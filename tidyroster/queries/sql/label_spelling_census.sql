-- uses: child_rows
SELECT
    MAP {'user_roles': 'role', 'user_divisions': 'division_name', 'user_logs': 'action'}[table_name]
        AS column_name,
    label AS raw_value,
    CASE
        WHEN trim(label, ' ') = '' THEN NULL
        WHEN table_name != 'user_divisions' THEN lower(trim(label, ' '))
        ELSE trim(regexp_replace(label, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')
    END AS clean_value,
    count(id) AS row_count,
    CASE WHEN table_name = 'user_divisions' THEN
        coalesce(clean_value IN ('HR', 'Tech', 'Finance', 'Ops'), false)
    END AS is_supported
FROM child_rows
WHERE label IS NOT NULL
GROUP BY table_name, label
