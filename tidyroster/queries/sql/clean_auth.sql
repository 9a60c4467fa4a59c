-- uses: dedupe_emails
SELECT * FROM dedupe_emails
