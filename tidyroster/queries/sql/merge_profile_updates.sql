-- uses: deciding_changes
SELECT * FROM users ANTI JOIN deciding_changes ON user_id = id
UNION ALL
SELECT * EXCLUDE (change_id, change_type) FROM deciding_changes WHERE change_type != 'delete'
