-- uses: stage_work_orders
SELECT synced_day, count(*) AS row_count, sum(COLUMNS(* EXCLUDE synced_day)::INT)::BIGINT
FROM (
    SELECT synced_at::DATE AS synced_day,
        work_order_id IS NULL AS null_id,
        vendor_name IS NULL AS null_vendor,
        hours_spent IS NULL AS null_hours,
        created_at_utc IS NULL AS null_created,
        (status NOT IN ('COMPLETED', 'IN PROGRESS')) IS TRUE AS bad_status,
        (status = 'COMPLETED') IS TRUE AND (completed_at_utc >= created_at_utc) IS NOT TRUE AS bad_times,
        null_id OR null_vendor OR null_hours OR null_created OR bad_status OR bad_times AS failing_rows
    FROM stage_work_orders
)
GROUP BY synced_day
