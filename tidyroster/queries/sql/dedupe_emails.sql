-- uses: drop_invalid_emails
SELECT * FROM drop_invalid_emails kept
WHERE NOT EXISTS (
    FROM drop_invalid_emails older
    WHERE older.email = kept.email AND older.created_at < kept.created_at
)
