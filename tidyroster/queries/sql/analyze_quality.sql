-- uses: null_profile, invalid_email_count, duplicate_usernames_sample
SELECT 'counter' AS section, item, amount
FROM null_profile
UNPIVOT (amount FOR item IN (total_rows, null_auth_id, null_full_name, null_username, null_phone))
UNION ALL SELECT 'counter', 'invalid_emails', invalid_emails FROM invalid_email_count
UNION ALL SELECT 'duplicate_username', * FROM duplicate_usernames_sample
