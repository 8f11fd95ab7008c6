-- uses: run_warehouse_full
SELECT table_name, if(table_name IN ('owners', 'kpis'), 2, 1) AS built_in_attempt, row_count FROM run_warehouse_full
