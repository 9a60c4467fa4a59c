-- uses: null_profile, invalid_phones, invalid_birth_dates
SELECT
    * EXCLUDE (null_birth_date, null_phone, null_email),
    (SELECT count(id) FROM invalid_phones) AS invalid_phone,
    (SELECT count(id) FROM invalid_birth_dates) AS invalid_birth_date,
    TIMESTAMP '2025-01-01' AS last_checked
FROM null_profile
