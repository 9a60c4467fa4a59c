-- uses: quality_monitor
SELECT * EXCLUDE (last_checked) FROM quality_monitor
