-- uses: clean_logs
SELECT * FROM clean_logs
