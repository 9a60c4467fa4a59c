-- uses: clean_users
SELECT * FROM user_roles
WHERE trim(role, ' ') != '' AND (user_id IN (SELECT id FROM clean_users)) IS NOT false
