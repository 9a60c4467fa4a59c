-- uses: null_invalid_birth_dates
SELECT * REPLACE (nullif(trim(bio, ' '), '') AS bio, nullif(trim(long_bio, ' '), '') AS long_bio)
FROM null_invalid_birth_dates
