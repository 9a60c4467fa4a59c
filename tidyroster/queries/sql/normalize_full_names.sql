-- uses: normalize_usernames
SELECT * REPLACE (trim(regexp_replace(full_name, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS full_name)
FROM normalize_usernames
