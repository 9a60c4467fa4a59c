-- uses: drop_incomplete_users
SELECT * FROM drop_incomplete_users
