SELECT DISTINCT username, count(username) OVER (PARTITION BY username) AS duplicate_count
FROM users
QUALIFY duplicate_count >= 2
