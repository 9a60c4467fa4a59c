SELECT
    users.*,
    email,
    auth.id IS NULL AS is_orphan,
    coalesce(trim(full_name, ' '), '') = '' AS lacks_name,
    coalesce(trim(username, ' '), '') = '' AS lacks_username,
    coalesce(trim(phone_number, ' '), '') = '' AS lacks_phone,
    coalesce(trim(email, ' '), '') = '' AS lacks_email,
    NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS bad_email,
    NOT regexp_full_match(phone_number, '\+?[0-9]{10,15}') AS bad_phone,
    birth_date NOT BETWEEN DATE '1900-01-01' AND DATE '2025-01-01' AS bad_birth_date,
    birth_date > DATE '2025-01-01' AS is_unborn
FROM users LEFT JOIN auth ON auth.id = auth_id
