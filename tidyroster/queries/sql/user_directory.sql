-- uses: clean_auth, clean_users, clean_roles, clean_divisions, clean_logs
SELECT
    id,
    username,
    full_name,
    (SELECT email FROM clean_auth WHERE id = u.auth_id) AS email,
    array(SELECT DISTINCT role FROM clean_roles WHERE user_id = u.id ORDER BY role) AS roles,
    (SELECT arg_max(division_name, id) FROM clean_divisions WHERE user_id = u.id) AS division_name,
    (SELECT count(id) FROM clean_logs WHERE user_id = u.id) AS log_count,
    (SELECT max(created_at) FROM clean_logs WHERE user_id = u.id) AS last_log_at
FROM clean_users u
