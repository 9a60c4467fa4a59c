SELECT id, username, full_name, birth_date, bio, address, phone_number, division_name
FROM users JOIN (SELECT user_id AS id, division_name FROM user_divisions) USING (id)
WHERE division_name = 'Tech'
