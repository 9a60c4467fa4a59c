-- uses: checked_users
SELECT id, username, birth_date FROM checked_users WHERE bad_birth_date
