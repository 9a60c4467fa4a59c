-- uses: null_short_phones
SELECT * REPLACE (lower(trim(username, ' ')) AS username) FROM null_short_phones
