-- uses: checked_users
SELECT id, username, birth_date, if(is_unborn, 'Future Date', 'Too Old') AS date_status
FROM checked_users WHERE bad_birth_date ORDER BY id LIMIT 5
