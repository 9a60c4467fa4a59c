-- uses: user_issue_list, clean_users, tidied_divisions
WITH placed(id, dimension, place) AS (
    SELECT id, 'signup_month', strftime(created_at, '%Y-%m') FROM users
    UNION ALL
    SELECT id, 'division', (
        SELECT arg_max_null(division_name, d.id) FROM tidied_divisions d WHERE user_id = users.id
    )
    FROM users
)
SELECT
    dimension,
    coalesce(place, '') AS group_name,
    count(id) AS user_count,
    count(id) FILTER (id IN (SELECT id FROM user_issue_list)) AS users_with_issues,
    count(id) FILTER (id NOT IN (SELECT id FROM clean_users)) AS users_removed,
    avg((id IN (SELECT id FROM user_issue_list))::INT) AS issue_rate
FROM placed
GROUP BY 1, 2
