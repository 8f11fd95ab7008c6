-- uses: build_executive_kpis, sync_horizons
WITH cutoff AS (
    SELECT of_all - INTERVAL 30 DAY FROM sync_horizons
), earlier AS (
    WITH raw_bookings AS (FROM main.raw_bookings WHERE synced_at < (FROM cutoff)),
        raw_work_orders AS (FROM main.raw_work_orders WHERE synced_at < (FROM cutoff)),
        raw_subscription_events AS (FROM main.raw_subscription_events WHERE synced_at < (FROM cutoff))
    FROM ({anew:build_executive_kpis})
)
SELECT coalesce(a.metric_group, b.metric_group) AS metric_group,
    coalesce(a.dimension_type, b.dimension_type) AS dimension_type,
    coalesce(a.dimension_value, b.dimension_value) AS dimension_value,
    coalesce(a.metric_name, b.metric_name) AS metric_name,
    CASE WHEN a.unit IS NULL THEN 'ADDED' WHEN b.unit IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
    a.metric_value AS old_value,
    b.metric_value AS new_value,
    round(new_value - old_value, 2) AS difference
FROM earlier AS a FULL JOIN build_executive_kpis AS b
    ON a.metric_id = b.metric_id AND a.dimension_value IS NOT DISTINCT FROM b.dimension_value
WHERE change_type <> 'CHANGED' OR old_value IS DISTINCT FROM new_value
