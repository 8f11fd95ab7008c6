-- The size and failures of each table that is built from the records in the surrounding table held.
WITH raw_bookings AS (
    SELECT DISTINCT * FROM main.raw_bookings SEMI JOIN (FROM held WHERE source = 'bookings') USING (record_id)
), raw_work_orders AS (
    SELECT DISTINCT * FROM main.raw_work_orders SEMI JOIN (FROM held WHERE source = 'work_orders') USING (record_id)
), raw_subscription_events AS (
    FROM main.raw_subscription_events SEMI JOIN (FROM held WHERE source = 'subscriptions') USING (record_id)
)
SELECT table_name, list_position(['staging', 'intermediate', 'marts'], layer) AS layer_no, row_count, failures
FROM ({anew:run_warehouse_full}) WHERE layer <> 'lookup'
