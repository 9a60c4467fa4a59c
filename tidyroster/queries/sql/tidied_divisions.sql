SELECT * REPLACE (
    trim(regexp_replace(division_name, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS division_name
)
FROM user_divisions
