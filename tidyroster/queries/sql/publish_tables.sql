-- uses: clean_tables
SELECT * FROM clean_tables
