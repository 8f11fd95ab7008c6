-- uses: work_order_turnaround
WITH months AS (
    SELECT orders.vendor_name, date_trunc('month', orders.created_at_utc)::DATE AS month, count(*) AS jobs,
        sum(hours_spent) AS billable_hours, billable_hours / jobs AS hours_per_job,
        count(done.completed_at_utc) AS completed_jobs, avg(turnaround_hours) AS avg_response_hours
    FROM dedupe_work_orders AS orders LEFT JOIN work_order_turnaround AS done USING (work_order_id)
    WHERE orders.created_at_utc IS NOT NULL
    GROUP BY 1, 2
)
SELECT months.*, months.jobs - coalesce(earlier.jobs, 0) AS jobs_change
FROM months LEFT JOIN months AS earlier
    ON earlier.vendor_name IS NOT DISTINCT FROM months.vendor_name AND earlier.month + INTERVAL 1 MONTH = months.month
