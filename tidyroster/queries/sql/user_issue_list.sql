-- uses: checked_users, duplicate_usernames, duplicate_emails
SELECT id, issue
FROM (
    SELECT
        id,
        is_orphan AS orphan,
        lacks_name AS missing_full_name,
        lacks_username AS missing_username,
        username IN (SELECT username FROM duplicate_usernames) AS duplicate_username,
        email IN (SELECT email FROM duplicate_emails) AS duplicate_email,
        bad_email AS invalid_email,
        bad_phone AS invalid_phone,
        bad_birth_date AS invalid_birth_date
    FROM checked_users
) UNPIVOT (applies FOR issue IN (columns(* EXCLUDE (id))))
WHERE applies
