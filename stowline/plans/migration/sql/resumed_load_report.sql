-- needs: loaded_table_totals
SELECT table_name,
    if(table_name IN ('facility', 'unit', 'tenant'), 1, 2) AS loaded_in_run,
    if(loaded_in_run = 1, row_count, 0) AS rows_after_stop,
    row_count AS final_rows, max_id, 0::BIGINT AS orphan_rows
FROM loaded_table_totals
