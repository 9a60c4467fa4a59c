-- uses: checked_users
SELECT
    'users' AS table_name,
    count(id) AS total_rows,
    count(id) - count(auth_id) AS null_auth_id,
    count(id) FILTER (lacks_name) AS null_full_name,
    count(id) FILTER (lacks_username) AS null_username,
    count(id) - count(birth_date) AS null_birth_date,
    count(id) FILTER (lacks_phone) AS null_phone,
    count(id) FILTER (lacks_email) AS null_email
FROM checked_users
