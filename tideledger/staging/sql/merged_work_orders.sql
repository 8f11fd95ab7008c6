-- The stored work orders after three runs that end at the work orders' own or the common horizon.
-- uses: stage_work_orders, sync_horizons
WITH runs AS (
    SELECT horizon, unnest([true, false, false]) AS is_first, last_run - to_days(unnest([4, 2, 0])) AS loaded_at
    FROM (UNPIVOT sync_horizons ON of_work_orders, of_all INTO NAME horizon VALUE last_run)
), offered AS (
    SELECT DISTINCT ON (horizon, loaded_at, work_order_id) *
    FROM stage_work_orders JOIN runs ON synced_at < loaded_at
    WHERE work_order_id IS NOT NULL
    ORDER BY synced_at DESC, record_id DESC
)
SELECT DISTINCT ON (horizon, work_order_id) * EXCLUDE (is_first) FROM offered
WHERE is_first OR created_at_utc >= loaded_at - INTERVAL 3 DAY
ORDER BY loaded_at DESC
