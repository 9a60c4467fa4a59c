-- uses: clean_bios, drop_invalid_emails
SELECT * FROM clean_bios SEMI JOIN drop_invalid_emails usable ON usable.id = auth_id
