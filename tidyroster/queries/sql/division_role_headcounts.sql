-- uses: clean_users, clean_roles, clean_divisions
WITH held AS (
    SELECT u.id, coalesce(division_name, '') AS unit, coalesce(role, '') AS duty
    FROM clean_users u
    LEFT JOIN clean_divisions d ON d.user_id = u.id
    LEFT JOIN clean_roles r ON r.user_id = u.id
)
SELECT
    ['division_role', 'division', 'role', 'total'][grouping(unit, duty) + 1] AS grouping_level,
    coalesce(unit, 'ALL') AS division_name,
    coalesce(duty, 'ALL') AS role,
    count(DISTINCT id) AS user_count
FROM held
GROUP BY CUBE (unit, duty)
HAVING user_count > 0
