-- uses: normalize_divisions
SELECT * FROM normalize_divisions kept
WHERE NOT EXISTS (
    FROM normalize_divisions older
    WHERE older.user_id = kept.user_id
        AND older.division_name = kept.division_name
        AND older.created_at < kept.created_at
)
