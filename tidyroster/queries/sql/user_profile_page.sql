-- uses: user_latest_division
SELECT * FROM user_latest_division WHERE id = 1001
