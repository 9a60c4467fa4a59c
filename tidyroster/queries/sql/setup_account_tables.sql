-- uses: declared_columns, raw_cells
SELECT
    table_name,
    column_name,
    position AS column_position,
    CASE
        WHEN suffix(column_name, 'id') THEN 'bigint'
        WHEN suffix(column_name, '_at') THEN 'timestamp_ntz'
        WHEN suffix(column_name, '_date') THEN 'date'
        ELSE 'string'
    END AS data_type,
    count(row_id) AS row_count,
    count(cell) AS filled_count
FROM declared_columns LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY ALL
