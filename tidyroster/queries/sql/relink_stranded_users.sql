-- uses: clean_users, clean_auth
SELECT
    u.id,
    auth_id AS old_auth_id,
    (
        SELECT first(id ORDER BY created_at NULLS LAST, id)
        FROM clean_auth WHERE email = dropped.email
    ) AS new_auth_id,
    email
FROM clean_users u JOIN normalize_emails dropped ON dropped.id = auth_id
WHERE auth_id NOT IN (SELECT id FROM clean_auth)
