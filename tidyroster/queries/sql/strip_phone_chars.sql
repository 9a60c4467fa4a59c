SELECT * REPLACE (regexp_replace(phone_number, '[^0-9+]', '', 'g') AS phone_number) FROM users
