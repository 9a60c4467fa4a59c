-- uses: dedupe_divisions
SELECT * FROM dedupe_divisions
