-- uses: null_profile
SELECT null_auth_id, null_full_name, null_username, null_phone FROM null_profile
