-- uses: dedupe_work_orders
SELECT work_order_id, vendor_name, created_at_utc, completed_at_utc,
    (epoch_us(completed_at_utc) - epoch_us(created_at_utc)) // 60000000 AS turnaround_minutes,
    turnaround_minutes / 60 AS turnaround_hours
FROM dedupe_work_orders
WHERE status = 'COMPLETED' AND completed_at_utc IS NOT NULL
