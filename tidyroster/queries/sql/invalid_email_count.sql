-- uses: checked_users
SELECT count(id) FILTER (bad_email) AS invalid_emails FROM checked_users
