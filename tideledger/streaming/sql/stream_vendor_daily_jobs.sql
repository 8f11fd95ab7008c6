-- uses: stage_work_orders
SELECT vendor_name, created_at_utc::DATE AS created_day,
    count(DISTINCT work_order_id) AS jobs, count(DISTINCT record_id) AS reports
FROM stage_work_orders
WHERE work_order_id IS NOT NULL AND created_at_utc >= synced_at - INTERVAL 3 DAY
GROUP BY vendor_name, created_day
