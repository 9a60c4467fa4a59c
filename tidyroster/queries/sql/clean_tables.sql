-- uses: declared_columns, clean_cells
SELECT
    table_name,
    count(DISTINCT row_id) AS row_count,
    count(row_id) - count(cell) AS null_cells,
    coalesce(sum(length(cell)) FILTER (column_name NOT SIMILAR TO '.*(id|_at|_date)'), 0)::BIGINT
        AS text_chars
FROM declared_columns LEFT JOIN clean_cells USING (table_name, column_name)
GROUP BY ALL
