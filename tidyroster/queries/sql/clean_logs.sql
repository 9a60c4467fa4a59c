-- uses: normalize_actions
SELECT * FROM normalize_actions
