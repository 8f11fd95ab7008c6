-- uses: build_executive_kpis
SELECT *,
    round(avg_response_time_hours
        - (SELECT metric_value FROM vendor_response_metrics WHERE dimension_type = 'COMPANY'), 2) AS response_gap_hours,
    if(avg_response_time_hours IS NULL, NULL,
        rank() OVER (ORDER BY avg_response_time_hours NULLS LAST)) AS response_rank
FROM (
    SELECT dimension_value AS vendor_name,
        max(metric_value) FILTER (metric_name = 'TOTAL_JOBS')::BIGINT AS total_jobs,
        max(metric_value) FILTER (metric_name = 'TOTAL_BILLABLE_HOURS') AS total_billable_hours,
        max(metric_value) FILTER (metric_name = 'UTILIZATION_HOURS_PER_JOB') AS utilization_hours_per_job,
        max(if(metric_name = 'COMPLETED_JOB_COUNT', metric_value, 0))::BIGINT AS completed_job_count,
        max(metric_value) FILTER (metric_name = 'AVG_RESPONSE_TIME_HOURS') AS avg_response_time_hours
    FROM build_executive_kpis WHERE dimension_type = 'VENDOR' GROUP BY dimension_value
)
