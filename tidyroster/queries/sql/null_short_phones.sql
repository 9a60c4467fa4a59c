-- uses: strip_phone_chars
SELECT * REPLACE (
    if(len(regexp_extract_all(phone_number, '[0-9]')) >= 10, phone_number, NULL) AS phone_number
)
FROM strip_phone_chars
