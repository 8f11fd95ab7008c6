-- uses: merged_work_orders
SELECT * EXCLUDE (horizon) FROM merged_work_orders WHERE horizon = 'of_work_orders'
