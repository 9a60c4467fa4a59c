-- uses: division_moves
WITH ends AS (
    SELECT *, (
        SELECT min(created_at) FROM division_moves later
        WHERE later.user_id = move.user_id
            AND later.created_at > move.created_at
            AND later.division_name != move.division_name
    ) AS valid_to
    FROM division_moves move
)
SELECT user_id, min(created_at) AS valid_from, valid_to, division_name FROM ends GROUP BY ALL
