-- uses: email_status_sample, phone_status_sample, birth_date_status_sample
SELECT 'email' AS check_name, id, username, email AS bad_value, email_status AS status
FROM email_status_sample
UNION ALL SELECT 'phone', * FROM phone_status_sample
UNION ALL
SELECT 'birth_date', id, username, birth_date::VARCHAR, date_status FROM birth_date_status_sample
