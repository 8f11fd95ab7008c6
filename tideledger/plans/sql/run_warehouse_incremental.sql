-- uses: merged_work_orders
WITH dedupe_work_orders AS (FROM merged_work_orders WHERE horizon = 'of_all')
SELECT *, (SELECT of_all FROM sync_horizons) AS calculated_at
FROM ({anew:build_executive_kpis given dedupe_work_orders})
