SELECT
    regexp_replace(regexp_replace(phone_number, '[A-Za-z]', 'a', 'g'), '\d', '9', 'g') AS shape,
    count(id) AS user_count,
    CASE
        WHEN phone_number SIMILAR TO '\+?\d{10,15}' THEN 'valid'
        WHEN regexp_replace(phone_number, '[^\d+]', '', 'g') SIMILAR TO '\+?\d{10,15}'
            THEN 'repairable'
        WHEN len(regexp_extract_all(phone_number, '\d')) < 10 THEN 'nulled'
        ELSE 'still_invalid'
    END AS verdict
FROM users
WHERE phone_number IS NOT NULL
GROUP BY ALL
