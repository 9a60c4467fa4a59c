-- uses: clean_bios
SELECT * FROM clean_bios
