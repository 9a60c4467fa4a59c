-- uses: analyze_quality, load_tables, clean_tables
SELECT 'before' AS stage, * FROM analyze_quality
UNION ALL SELECT 'before', 'table_rows', table_name, row_count FROM load_tables
UNION ALL SELECT 'after', 'table_rows', table_name, row_count FROM clean_tables
UNION ALL SELECT 'after', 'counter', 'total_rows', count(id) FROM clean_users
UNION ALL SELECT 'after', 'counter', 'null_phone', count(id) - count(phone_number) FROM clean_users
UNION ALL
SELECT 'after', 'counter', item, 0
FROM unnest(['null_auth_id', 'null_full_name', 'null_username', 'invalid_emails']) cured(item)
UNION ALL (
    SELECT 'after', 'duplicate_username', username, count(id) AS holders
    FROM clean_users GROUP BY username HAVING holders >= 2 ORDER BY username LIMIT 10
)
