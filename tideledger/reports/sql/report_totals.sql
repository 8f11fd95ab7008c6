-- The row count and control total of each stored report.
-- uses: build_vendor_dimension, build_work_order_facts, build_booking_facts, owner_overview, marina_fee_summary
-- uses: revenue_by_plan, vendor_scorecard, vendor_monthly_performance, category_response_rollup, sync_horizons
SELECT report, row_count, coalesce(total, 0) AS control_total FROM (
    SELECT 'build_vendor_dimension', count(*), sum(jobs)::DOUBLE FROM build_vendor_dimension
    UNION ALL SELECT 'build_work_order_facts', count(*), sum(turnaround_hours) FROM build_work_order_facts
    UNION ALL SELECT 'build_booking_facts', count(*), sum(slip_fee) FROM build_booking_facts
    UNION ALL SELECT 'owner_overview', count(*), sum(active_mrr) FROM owner_overview
    UNION ALL SELECT 'marina_fee_summary', count(*), sum(owners) FROM marina_fee_summary
    UNION ALL SELECT 'revenue_by_plan', count(*), sum(arr) FROM revenue_by_plan
    UNION ALL SELECT 'vendor_scorecard', count(*), sum(completed_job_count) FROM vendor_scorecard
    UNION ALL SELECT 'vendor_monthly_performance', count(*), sum(billable_hours) FROM vendor_monthly_performance
    UNION ALL SELECT 'category_response_rollup', count(*), sum(p90_hours) FROM category_response_rollup
    UNION ALL SELECT 'read_recent_vendor_days', count(DISTINCT (created_at_utc::DATE, vendor_name)),
        count(completed_at_utc) FILTER (status = 'COMPLETED')
    FROM dedupe_work_orders JOIN sync_horizons ON created_at_utc >= of_all - INTERVAL 30 DAY AND created_at_utc < of_all
) AS totals (report, row_count, total)
