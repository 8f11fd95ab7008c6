-- uses: build_executive_kpis
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT *, now() AS calculated_at FROM build_executive_kpis))
    ON COLUMNS(*) INTO NAME column_name VALUE failures
), strangers AS (
    UNPIVOT (
        SELECT count(DISTINCT metric_group)
                FILTER (metric_group NOT IN ('REVENUE', 'VENDOR_UTILIZATION', 'VENDOR_RESPONSE_TIME')) AS metric_group,
            count(DISTINCT dimension_type)
                FILTER (dimension_type NOT IN ('COMPANY', 'VENDOR', 'OWNER')) AS dimension_type,
            count(DISTINCT metric_name) FILTER (metric_name NOT IN (
                'ACTIVE_MRR', 'ARR', 'TOTAL_JOBS', 'TOTAL_BILLABLE_HOURS', 'UTILIZATION_HOURS_PER_JOB',
                'COMPLETED_JOB_COUNT', 'AVG_RESPONSE_TIME_HOURS')) AS metric_name,
            count(DISTINCT unit) FILTER (unit NOT IN ('USD', 'HOURS', 'HOURS_PER_JOB', 'COUNT')) AS unit
        FROM build_executive_kpis
    ) ON COLUMNS(*) INTO NAME column_name VALUE failures
)
SELECT 'kpis' AS table_name, *, failures = 0 AS passed FROM (
    SELECT 'not_null' AS check_name, * FROM nulls
    UNION ALL SELECT 'accepted_values', * FROM strangers
    UNION ALL SELECT 'unique', 'metric_id', count(*)
        FROM (SELECT 1 FROM build_executive_kpis GROUP BY metric_id HAVING count(*) > 1)
)
