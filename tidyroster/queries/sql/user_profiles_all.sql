-- uses: user_counts
SELECT *
FROM users
LEFT JOIN (SELECT id AS auth_id, email FROM auth) USING (auth_id)
LEFT JOIN (SELECT user_id AS id, role FROM user_roles) USING (id)
LEFT JOIN (SELECT user_id AS id, division_name FROM user_divisions) USING (id)
JOIN user_counts USING (id)
