-- uses: invalid_emails
SELECT *, 'Invalid' AS email_status FROM invalid_emails ORDER BY id LIMIT 5
