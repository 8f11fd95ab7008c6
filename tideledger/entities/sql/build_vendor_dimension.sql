-- uses: dedupe_work_orders
SELECT md5('vendor|' || vendor_name) AS vendor_id, vendor_name, count(*) AS jobs,
    min(created_at_utc) AS first_created_at, max(created_at_utc) AS last_created_at
FROM dedupe_work_orders
WHERE vendor_name IS NOT NULL
GROUP BY vendor_name
