-- uses: sync_horizons, screened_records
WITH offered AS MATERIALIZED (
    SELECT 1 AS run_no, * FROM (
        WITH run_time AS (SELECT of_all - INTERVAL 4 DAY FROM sync_horizons) FROM ({anew:clean_before_run}))
    UNION ALL SELECT 2, * FROM (
        WITH run_time AS (SELECT of_all - INTERVAL 2 DAY FROM sync_horizons) FROM ({anew:clean_before_run}))
    UNION ALL SELECT 3, source, record_id FROM screened_records
), after_run AS MATERIALIZED (
    FROM offered WHERE source = 'subscriptions'
    UNION ALL FROM offered SEMI JOIN dedupe_bookings USING (record_id) WHERE source = 'bookings'
    UNION ALL (
        SELECT DISTINCT ON (later, work_order_id) later::INT, source, record_id
        FROM offered JOIN stage_work_orders USING (record_id), sync_horizons, range(1, 4) AS runs (later)
        WHERE source = 'work_orders' AND work_order_id IS NOT NULL AND run_no <= later
            AND (run_no = 1 OR created_at_utc >= of_all - to_days(2 * (3 - run_no) + 3))
        ORDER BY run_no DESC
    )
), if_built AS MATERIALIZED (
    SELECT 1 AS run_no, * FROM (WITH held AS (FROM after_run WHERE run_no = 1) FROM ({anew:tables_of_records}))
    UNION ALL SELECT 2, * FROM (WITH held AS (FROM after_run WHERE run_no = 2) FROM ({anew:tables_of_records}))
    UNION ALL SELECT 3, * FROM (WITH held AS (FROM after_run WHERE run_no = 3) FROM ({anew:tables_of_records}))
), gated AS (
    SELECT *, layer_no <= coalesce(min(layer_no) FILTER (failures > 0) OVER (PARTITION BY run_no), 3) AS is_built
    FROM if_built
)
SELECT run_no, table_name,
    CASE WHEN NOT is_built THEN 'SKIPPED' WHEN failures > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
    if(is_built, failures, NULL) AS failures,
    max_by(row_count, run_no) FILTER (is_built) OVER so_far AS row_count,
    max(run_no) FILTER (is_built) OVER so_far AS built_in_run
FROM gated
WINDOW so_far AS (PARTITION BY table_name ORDER BY run_no)
