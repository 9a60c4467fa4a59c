-- uses: child_rows, clean_cells
WITH suspects(table_name, id, reason) AS (
    SELECT 'auth', id, if(id IN (SELECT id FROM drop_invalid_emails), 'duplicate', 'invalid_email')
    FROM auth
    UNION ALL
    SELECT 'users', id, CASE
        WHEN id IN (SELECT id FROM dedupe_usernames) THEN 'incomplete'
        WHEN id IN (SELECT id FROM drop_orphan_users) THEN 'duplicate'
        WHEN auth_id IN (SELECT id FROM auth) THEN 'invalid_email'
        ELSE 'no_credential'
    END
    FROM users
    UNION ALL
    SELECT table_name, id, CASE
        WHEN coalesce(trim(label, ' '), '') = '' THEN 'blank_label'
        WHEN user_id IN (SELECT id FROM clean_users) THEN 'duplicate'
        WHEN user_id IN (SELECT id FROM users) THEN 'user_removed'
        ELSE 'unknown_user'
    END
    FROM child_rows
)
SELECT * FROM suspects s ANTI JOIN clean_cells c ON c.table_name = s.table_name AND c.row_id = s.id
