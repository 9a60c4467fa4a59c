-- uses: checked_users
SELECT id, username, phone_number FROM checked_users WHERE bad_phone
