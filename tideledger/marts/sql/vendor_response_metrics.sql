-- uses: work_order_turnaround
SELECT * FROM (
    SELECT 'VENDOR_RESPONSE_TIME' AS metric_group,
        if(is_company, 'COMPANY', 'VENDOR') AS dimension_type,
        if(is_company, 'ALL', vendor_name) AS dimension_value,
        unnest(['AVG_RESPONSE_TIME_HOURS', 'COMPLETED_JOB_COUNT']) AS metric_name,
        unnest([sign(minutes) * ((100 * abs(minutes) + 30 * timed) // (60 * timed)) / 100, jobs]) AS metric_value,
        unnest(['HOURS', 'COUNT']) AS unit
    FROM (
        SELECT vendor_name, grouping(vendor_name) = 1 AS is_company, count(*) AS jobs,
            sum(turnaround_minutes) AS minutes, nullif(count(turnaround_minutes), 0) AS timed
        FROM work_order_turnaround GROUP BY ROLLUP (vendor_name)
    )
)
WHERE dimension_type = 'VENDOR' OR unit = 'HOURS'
