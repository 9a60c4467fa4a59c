-- uses: declared_columns, clean_cells
SELECT
    table_name,
    column_name,
    count(row_id) AS row_count,
    count(row_id) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM declared_columns LEFT JOIN clean_cells USING (table_name, column_name)
GROUP BY ALL
