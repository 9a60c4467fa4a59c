-- uses: clean_auth
SELECT id, email, created_at FROM clean_auth
