-- uses: normalize_roles
SELECT * FROM normalize_roles kept
WHERE NOT EXISTS (
    FROM normalize_roles older
    WHERE older.user_id = kept.user_id
        AND older.role = kept.role
        AND older.created_at < kept.created_at
)
