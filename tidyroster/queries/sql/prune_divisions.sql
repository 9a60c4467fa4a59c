-- uses: clean_users
SELECT * FROM user_divisions
WHERE trim(division_name, ' ') != '' AND (user_id IN (SELECT id FROM clean_users)) IS NOT false
