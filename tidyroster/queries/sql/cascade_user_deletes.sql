-- uses: deciding_changes, child_rows
WITH fates AS (
    SELECT *, id IN (SELECT user_id FROM deciding_changes WHERE change_type = 'delete') AS erased
    FROM users
)
SELECT 'users' AS table_name, id FROM fates WHERE erased
UNION ALL
SELECT table_name, id FROM child_rows WHERE user_id IN (SELECT id FROM fates WHERE erased)
UNION ALL
SELECT 'auth', id FROM auth WHERE (SELECT bool_and(erased) FROM fates WHERE auth_id = auth.id)
