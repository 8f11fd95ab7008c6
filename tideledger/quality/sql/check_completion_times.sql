-- uses: stage_work_orders
SELECT record_id, work_order_id, vendor_name, created_at_utc, completed_at_utc,
    CASE
        WHEN completed_at_utc IS NULL THEN 'NO_COMPLETION_TIME'
        WHEN created_at_utc IS NULL THEN 'NO_CREATION_TIME'
        WHEN completed_at_utc < created_at_utc THEN 'REVERSED'
    END AS problem
FROM stage_work_orders
WHERE status = 'COMPLETED' AND problem IS NOT NULL
