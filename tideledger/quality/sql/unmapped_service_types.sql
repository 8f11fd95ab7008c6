-- uses: dedupe_work_orders
SELECT lower({strip:raw_service_type}) AS match_key, count(*) AS jobs, count(DISTINCT vendor_name) AS vendors,
    sum(hours_spent) AS billable_hours, jobs / (SELECT count(*) FROM dedupe_work_orders) AS job_share
FROM dedupe_work_orders
WHERE service_category = 'Unknown'
GROUP BY match_key
