-- uses: load_work_orders_incremental, dedupe_work_orders
WITH versions AS (
    SELECT * EXCLUDE (loaded_at), false AS backfilled FROM load_work_orders_incremental
    UNION ALL SELECT *, true FROM dedupe_work_orders
)
SELECT * FROM versions
WHERE backfilled = (work_order_id IN (
    SELECT work_order_id FROM versions
    JOIN sync_horizons ON created_at_utc >= of_work_orders - INTERVAL 7 DAY AND created_at_utc < of_work_orders
))
