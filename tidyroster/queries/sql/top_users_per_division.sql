-- uses: user_directory
SELECT
    division_name,
    row_number() OVER (PARTITION BY division_name ORDER BY log_count DESC, id)::INT AS place,
    id,
    username,
    log_count
FROM user_directory
WHERE division_name IS NOT NULL
QUALIFY place <= 10
