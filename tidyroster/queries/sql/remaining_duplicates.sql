-- uses: clean_users, clean_auth
SELECT 'Duplicate usernames remaining' AS check_type, count(DISTINCT username) AS count
FROM clean_users one JOIN clean_users other USING (username) WHERE one.id < other.id
UNION ALL
SELECT 'Duplicate emails remaining', count(DISTINCT email)
FROM clean_auth one JOIN clean_auth other USING (email) WHERE one.id < other.id
