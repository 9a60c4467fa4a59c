-- uses: invalid_phones
SELECT *, 'Invalid' AS phone_status FROM invalid_phones ORDER BY id LIMIT 5
