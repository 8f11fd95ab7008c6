-- uses: build_vendor_dimension, work_order_turnaround
SELECT work_order_id, vendor_id, service_category, status,
    orders.created_at_utc::DATE AS created_day, orders.completed_at_utc::DATE AS completed_day,
    hours_spent, turnaround_hours
FROM dedupe_work_orders AS orders
LEFT JOIN build_vendor_dimension USING (vendor_name)
LEFT JOIN work_order_turnaround USING (work_order_id)
