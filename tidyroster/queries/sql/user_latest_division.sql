-- uses: checked_users
SELECT
    id, username, full_name, birth_date, bio, long_bio, profile_json, address, phone_number,
    created_at, updated_at, email, role, division_name
FROM checked_users
LEFT JOIN (SELECT user_id AS id, role FROM user_roles) USING (id)
LEFT JOIN (
    SELECT user_id, arg_max_null(division_name, id) FROM user_divisions GROUP BY user_id
) latest(id, division_name) USING (id)
