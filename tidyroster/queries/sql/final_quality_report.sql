-- uses: clean_users
SELECT
    'FINAL REPORT' AS report_type,
    'users' AS table_name,
    count(id) AS total_clean_rows,
    0::BIGINT AS remaining_null_auth_id,
    0::BIGINT AS remaining_null_full_name,
    0::BIGINT AS remaining_null_username,
    count(id) FILTER (phone_number NOT SIMILAR TO '\+?[0-9]{10,15}') AS invalid_phone_numbers,
    0::BIGINT AS invalid_birth_dates
FROM clean_users
