-- uses: clean_auth, clean_users, clean_roles, clean_divisions, clean_logs
WITH states(table_name, step, id, content) AS (
    SELECT 'auth', 0, id, to_json(t) FROM auth t
    UNION ALL SELECT 'auth', 1, id, to_json(t) FROM normalize_emails t
    UNION ALL SELECT 'auth', 2, id, to_json(t) FROM drop_invalid_emails t
    UNION ALL SELECT 'auth', 11, id, to_json(t) FROM dedupe_emails t
    UNION ALL SELECT 'users', 0, id, to_json(t) FROM users t
    UNION ALL SELECT 'users', 3, id, to_json(t) FROM strip_phone_chars t
    UNION ALL SELECT 'users', 4, id, to_json(t) FROM null_short_phones t
    UNION ALL SELECT 'users', 5, id, to_json(t) FROM normalize_usernames t
    UNION ALL SELECT 'users', 6, id, to_json(t) FROM normalize_full_names t
    UNION ALL SELECT 'users', 7, id, to_json(t) FROM null_invalid_birth_dates t
    UNION ALL SELECT 'users', 8, id, to_json(t) FROM clean_bios t
    UNION ALL SELECT 'users', 9, id, to_json(t) FROM drop_orphan_users t
    UNION ALL SELECT 'users', 10, id, to_json(t) FROM dedupe_usernames t
    UNION ALL SELECT 'users', 12, id, to_json(t) FROM drop_incomplete_users t
    UNION ALL SELECT 'user_roles', 0, id, to_json(t) FROM user_roles t
    UNION ALL SELECT 'user_roles', 13, id, to_json(t) FROM prune_roles t
    UNION ALL SELECT 'user_roles', 14, id, to_json(t) FROM normalize_roles t
    UNION ALL SELECT 'user_roles', 15, id, to_json(t) FROM dedupe_roles t
    UNION ALL SELECT 'user_divisions', 0, id, to_json(t) FROM user_divisions t
    UNION ALL SELECT 'user_divisions', 16, id, to_json(t) FROM prune_divisions t
    UNION ALL SELECT 'user_divisions', 17, id, to_json(t) FROM normalize_divisions t
    UNION ALL SELECT 'user_divisions', 18, id, to_json(t) FROM dedupe_divisions t
    UNION ALL SELECT 'user_logs', 0, id, to_json(t) FROM user_logs t
    UNION ALL SELECT 'user_logs', 19, id, to_json(t) FROM prune_logs t
    UNION ALL SELECT 'user_logs', 20, id, to_json(t) FROM normalize_actions t
),
steps AS (
    SELECT table_name, unnest(numbers) AS step_number, unnest([0] || numbers[:-2]) AS previous
    FROM (VALUES
        ('auth', [1, 2, 11]),
        ('users', [3, 4, 5, 6, 7, 8, 9, 10, 12]),
        ('user_roles', [13, 14, 15]),
        ('user_divisions', [16, 17, 18]),
        ('user_logs', [19, 20])
    ) by_table(table_name, numbers)
)
SELECT
    step_number,
    steps.table_name,
    count(was.id) AS rows_in,
    count(*) FILTER (was.content != now.content) AS rows_changed,
    count(was.id) - count(now.id) AS rows_removed
FROM steps
LEFT JOIN states was ON was.table_name = steps.table_name AND was.step = previous
LEFT JOIN states now ON now.step = step_number AND now.id = was.id
GROUP BY ALL
