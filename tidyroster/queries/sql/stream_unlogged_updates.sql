SELECT DISTINCT change_id, user_id, updated_at
FROM profile_updates change
WHERE change_type = 'update' AND user_id IS NOT NULL AND updated_at IS NOT NULL AND NOT EXISTS (
    FROM user_logs entry
    WHERE entry.user_id = change.user_id
        AND lower(trim(action, ' ')) = 'profile_updated'
        AND abs(epoch_us(entry.created_at) - epoch_us(updated_at)) <= 300_000_000
)
