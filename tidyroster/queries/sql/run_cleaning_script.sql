-- uses: load_tables, clean_tables, cleaning_change_log
SELECT
    table_name,
    was.row_count AS rows_before,
    was.row_count - now.row_count AS rows_removed,
    (SELECT count(DISTINCT id) FROM cleaning_change_log c WHERE c.table_name = was.table_name)
        AS rows_changed,
    now.row_count AS rows_after
FROM load_tables was JOIN clean_tables now USING (table_name)
