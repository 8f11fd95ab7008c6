WITH changes AS (
    SELECT work_order_id, record_id, lag(status) OVER history AS previous_status, status, synced_at
    FROM (SELECT DISTINCT work_order_id, record_id, upper(status) AS status, synced_at FROM raw_work_orders)
    WHERE work_order_id IS NOT NULL
    WINDOW history AS (PARTITION BY work_order_id ORDER BY synced_at, record_id)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM previous_status
)
SELECT work_order_id,
    (row_number() OVER (PARTITION BY work_order_id ORDER BY synced_at, record_id))::INT AS change_no,
    * EXCLUDE (work_order_id)
FROM changes
