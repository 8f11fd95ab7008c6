-- uses: dedupe_work_orders, sync_horizons
SELECT created_at_utc::DATE AS created_day, vendor_name, count(*) AS jobs,
    count(completed_at_utc) FILTER (status = 'COMPLETED') AS completed_jobs, sum(hours_spent) AS billable_hours
FROM dedupe_work_orders
JOIN sync_horizons ON created_at_utc >= of_work_orders - INTERVAL 30 DAY AND created_at_utc < of_work_orders
GROUP BY created_day, vendor_name
