-- uses: raw_cells, clean_cells
SELECT table_name, row_id AS id, column_name, was.cell AS old_value, now.cell AS new_value
FROM raw_cells was JOIN clean_cells now USING (table_name, row_id, column_name)
WHERE was.cell IS DISTINCT FROM now.cell
