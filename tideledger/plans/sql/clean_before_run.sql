-- The records that are clean at the one time in the surrounding table run_time.
WITH raw_bookings AS (FROM main.raw_bookings WHERE synced_at < (FROM run_time)),
    raw_work_orders AS (FROM main.raw_work_orders WHERE synced_at < (FROM run_time)),
    raw_subscription_events AS (FROM main.raw_subscription_events WHERE synced_at < (FROM run_time))
SELECT source, record_id FROM ({anew:screened_records}) WHERE reasons = ''
