-- uses: merge_profile_updates
SELECT * FROM merge_profile_updates
