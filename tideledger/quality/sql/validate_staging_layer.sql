-- uses: check_duplicate_keys, check_accepted_status, check_completion_times
WITH nulls AS (
    UNPIVOT (
        SELECT 'bookings' AS table_name,
            count(*) - count(COLUMNS(['booking_id', 'customer_full_name', 'hull_id', 'slip_fee']))
        FROM stage_bookings
        UNION ALL BY NAME
        SELECT 'work_orders' AS table_name, count(*) - count(
            COLUMNS(['work_order_id', 'vendor_name', 'hours_spent', 'created_at_utc', 'service_category']))
        FROM stage_work_orders
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE failures
)
SELECT *, failures = 0 AS passed FROM (
    SELECT table_name, 'not_null' AS check_name, column_name, failures FROM nulls
    UNION ALL SELECT 'bookings', 'unique', 'booking_id', count(*)
        FROM check_duplicate_keys WHERE table_name = 'bookings'
    UNION ALL SELECT 'work_orders', 'unique', 'work_order_id', count(*)
        FROM check_duplicate_keys WHERE table_name = 'work_orders'
    UNION ALL SELECT 'work_orders', 'accepted_values', 'status', count(*) FROM check_accepted_status
    UNION ALL SELECT 'work_orders', 'completed_has_time', 'completed_at_utc', count(*)
        FROM check_completion_times WHERE completed_at_utc IS NULL
    UNION ALL SELECT 'work_orders', 'completed_valid_times', 'completed_at_utc', count(*) FROM check_completion_times
)
