-- Hours are summed as whole billionths, so that rounding is integer arithmetic.
-- uses: dedupe_work_orders
SELECT 'VENDOR_UTILIZATION' AS metric_group, 'VENDOR' AS dimension_type, vendor_name AS dimension_value,
    unnest(['TOTAL_BILLABLE_HOURS', 'TOTAL_JOBS', 'UTILIZATION_HOURS_PER_JOB']) AS metric_name,
    unnest([
        sign(billionths) * ((abs(billionths) + 5000000) // 10000000) / 100,
        jobs,
        sign(billionths) * ((abs(billionths) + 5000000 * jobs) // (10000000 * jobs)) / 100
    ]) AS metric_value,
    unnest(['HOURS', 'COUNT', 'HOURS_PER_JOB']) AS unit
FROM (
    SELECT vendor_name, count(*) AS jobs, sum((hours_spent * 1e9)::HUGEINT) AS billionths
    FROM dedupe_work_orders GROUP BY vendor_name
)
