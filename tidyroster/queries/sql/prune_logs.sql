-- uses: clean_users
SELECT * FROM user_logs
WHERE trim(action, ' ') != '' AND (user_id IN (SELECT id FROM clean_users)) IS NOT false
