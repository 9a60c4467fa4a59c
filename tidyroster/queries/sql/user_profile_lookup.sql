-- uses: user_profiles_all
SELECT * FROM user_profiles_all WHERE id = 1001
