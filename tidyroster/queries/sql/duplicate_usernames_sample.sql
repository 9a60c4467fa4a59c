-- uses: duplicate_usernames
SELECT * FROM duplicate_usernames ORDER BY username LIMIT 10
