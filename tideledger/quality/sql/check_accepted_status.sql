SELECT upper(status) AS status, count(*) AS row_count, count(DISTINCT vendor_name) AS vendors,
    min(work_order_id) AS example_work_order_id
FROM raw_work_orders
WHERE upper(status) NOT IN ('COMPLETED', 'IN PROGRESS')
GROUP BY 1
