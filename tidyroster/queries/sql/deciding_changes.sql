-- uses: timely_changes
SELECT * FROM timely_changes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, change_id DESC) = 1
