-- uses: work_order_turnaround
SELECT
    CASE grouping(service_category, month) WHEN 0 THEN 'CATEGORY_MONTH' WHEN 1 THEN 'CATEGORY' ELSE 'ALL' END AS level,
    service_category, month, count(*) AS jobs, avg(hours) AS avg_hours,
    list_sort(list(hours))[(5 * count(*) + 9) // 10] AS p50_hours,
    list_sort(list(hours))[(9 * count(*) + 9) // 10] AS p90_hours
FROM (
    SELECT service_category, date_trunc('month', done.completed_at_utc)::DATE AS month, turnaround_hours AS hours
    FROM work_order_turnaround AS done JOIN dedupe_work_orders USING (work_order_id)
    WHERE turnaround_hours IS NOT NULL
)
GROUP BY ROLLUP (service_category, month)
HAVING jobs > 0
