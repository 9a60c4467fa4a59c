-- uses: user_profile_lookup
SELECT * FROM user_profile_lookup
