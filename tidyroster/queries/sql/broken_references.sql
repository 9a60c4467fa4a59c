-- uses: parent_links
SELECT
    table_name,
    id,
    if(parent_id IS NULL, 'null_reference', 'dangling_reference') AS problem,
    parent_id AS missing_id
FROM parent_links WHERE NOT has_parent
UNION ALL
SELECT 'auth', auth.id, if(count(users.id) = 0, 'unused', 'shared'), NULL
FROM auth LEFT JOIN users ON auth.id = auth_id GROUP BY auth.id HAVING count(users.id) != 1
