-- uses: dedupe_usernames
SELECT * FROM dedupe_usernames WHERE full_name != '' AND username != ''
