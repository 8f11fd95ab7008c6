-- uses: merged_work_orders
WITH dedupe_work_orders AS (FROM merged_work_orders WHERE horizon = 'of_all')
FROM ({anew:report_totals given dedupe_work_orders})
