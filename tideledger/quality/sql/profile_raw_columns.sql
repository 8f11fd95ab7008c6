WITH text_columns AS (
    SELECT table_name, column_name FROM (
        SELECT 'raw_bookings' AS table_name, * FROM (DESCRIBE raw_bookings)
        UNION ALL SELECT 'raw_work_orders', * FROM (DESCRIBE raw_work_orders)
        UNION ALL SELECT 'raw_subscription_events', * FROM (DESCRIBE raw_subscription_events)
    ) WHERE column_type = 'VARCHAR'
), cells AS (
    SELECT column_name, value, count(*) OVER (PARTITION BY column_name, value) AS occurrences FROM (
        FROM raw_bookings UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            customer_full_name, raw_contact, boat_name, hull_id, slip_fee, marina_code))
        UNION ALL BY NAME
        FROM raw_work_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            work_order_id, vendor_name, raw_service_type, hours_spent, status, created_at, completed_at))
        UNION ALL BY NAME
        FROM raw_subscription_events UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            sub_id, customer_email, plan_name, event_type))
    )
)
SELECT table_name, column_name,
    count(occurrences) AS row_count,
    row_count - count(value) AS null_count,
    count(*) FILTER ({strip:value} = '') AS blank_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY occurrences DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(occurrences) FILTER (value IS NOT NULL), 0) AS top_count
FROM text_columns LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name
