-- uses: prune_logs
SELECT * REPLACE (lower(trim(action, ' ')) AS action) FROM prune_logs
