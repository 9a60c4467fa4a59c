-- uses: drop_orphan_users
SELECT * FROM drop_orphan_users kept
WHERE NOT EXISTS (
    FROM drop_orphan_users older
    WHERE older.username = kept.username AND older.created_at < kept.created_at
)
