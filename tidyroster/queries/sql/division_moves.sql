-- uses: tidied_divisions
SELECT * FROM tidied_divisions
WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND division_name != ''
QUALIFY id = max(id) OVER (PARTITION BY user_id, created_at)
