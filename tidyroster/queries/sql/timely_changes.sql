SELECT DISTINCT change.*
FROM profile_updates change LEFT JOIN users ON users.id = user_id
WHERE change_type IN ('insert', 'update', 'delete')
    AND user_id IS NOT NULL
    AND change.updated_at >= coalesce(users.updated_at, change.updated_at)
