-- uses: user_counts
WITH members AS (
    SELECT *, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS age_rank
    FROM users JOIN user_counts USING (id)
    WHERE trim(username, ' ') != ''
)
SELECT
    arg_min(id, age_rank) AS survivor_id,
    lower(trim(username, ' ')) AS username,
    count(id) AS member_count,
    arg_min(full_name, age_rank) FILTER (trim(full_name, ' ') != '') AS full_name,
    arg_min(birth_date, age_rank) AS birth_date,
    arg_min(address, age_rank) FILTER (trim(address, ' ') != '') AS address,
    arg_min(phone_number, age_rank) FILTER (trim(phone_number, ' ') != '') AS phone_number,
    sum(log_count)::BIGINT AS log_count,
    sum(role_count)::BIGINT AS role_count,
    sum(division_count)::BIGINT AS division_count
FROM members
GROUP BY 2
HAVING member_count >= 2
