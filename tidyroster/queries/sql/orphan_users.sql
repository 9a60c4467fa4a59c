-- uses: checked_users
SELECT id, username, auth_id FROM checked_users WHERE is_orphan
