SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM auth
