-- uses: work_order_turnaround
SELECT DISTINCT vendor_name, completed_day,
    count(*) OVER (PARTITION BY vendor_name, completed_day) AS day_jobs,
    count(*) OVER period AS jobs_30d,
    avg(turnaround_minutes) OVER period / 60 AS avg_response_hours_30d
FROM (SELECT *, completed_at_utc::DATE AS completed_day FROM work_order_turnaround)
WHERE turnaround_minutes IS NOT NULL
WINDOW period AS (PARTITION BY vendor_name ORDER BY completed_day RANGE INTERVAL 29 DAYS PRECEDING)
