-- uses: dedupe_roles
SELECT * FROM dedupe_roles
