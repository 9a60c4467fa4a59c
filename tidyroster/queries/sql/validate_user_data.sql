-- uses: checked_users
WITH offences(issue_type, offending) AS (
    SELECT 'Invalid Email Format', list(email) FILTER (bad_email) FROM checked_users
    UNION ALL
    SELECT 'Invalid Phone Number', list(phone_number) FILTER (bad_phone) FROM checked_users
    UNION ALL
    SELECT 'Future Birth Date', list(birth_date::VARCHAR) FILTER (is_unborn) FROM checked_users
)
SELECT
    issue_type,
    coalesce(len(offending), 0) AS issue_count,
    array_to_string(list_sort(list_distinct(offending)), ', ') AS sample_records
FROM offences
