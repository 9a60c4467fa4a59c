-- uses: normalize_full_names
SELECT * REPLACE (
    if(birth_date BETWEEN DATE '1900-01-01' AND DATE '2025-01-01', birth_date, NULL) AS birth_date
)
FROM normalize_full_names
