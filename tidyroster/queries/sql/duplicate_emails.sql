-- uses: checked_users
SELECT DISTINCT email, count(email) OVER (PARTITION BY email) AS duplicate_count
FROM checked_users
QUALIFY duplicate_count >= 2
