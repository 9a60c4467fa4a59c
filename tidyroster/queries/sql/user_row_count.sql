SELECT 'users' AS table_name, count(id) AS total_rows FROM users
