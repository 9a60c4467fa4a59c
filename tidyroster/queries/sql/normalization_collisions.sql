SELECT
    column_name,
    lower(trim(spelling, ' ')) AS normalized_value,
    count(DISTINCT spelling) AS spelling_count,
    count(id) AS row_count,
    min(id) AS lowest_id
FROM (
    SELECT 'email', id, email FROM auth UNION ALL SELECT 'username', id, username FROM users
) stored(column_name, id, spelling)
GROUP BY ALL
HAVING spelling_count >= 2
