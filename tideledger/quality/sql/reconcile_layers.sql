-- uses: dedupe_bookings, dedupe_work_orders, latest_subscription_state
WITH logged (source, synced_at, record_id, has_id, is_kept) AS (
    SELECT 'bookings', synced_at, record_id, booking_id IS NOT NULL,
        record_id IN (SELECT record_id FROM dedupe_bookings) FROM raw_bookings
    UNION ALL SELECT 'work_orders', synced_at, record_id, work_order_id IS NOT NULL,
        record_id IN (SELECT record_id FROM dedupe_work_orders) FROM raw_work_orders
    UNION ALL SELECT 'subscriptions', synced_at, record_id, sub_id IS NOT NULL,
        record_id IN (SELECT record_id FROM latest_subscription_state) FROM raw_subscription_events
)
SELECT source, synced_at::DATE AS synced_day, count(*) AS raw_rows,
    raw_rows - count(DISTINCT record_id) AS copy_rows,
    count(DISTINCT record_id) FILTER (is_kept) AS kept_rows,
    count(DISTINCT record_id) FILTER (NOT is_kept AND NOT has_id) AS no_id_rows,
    count(DISTINCT record_id) FILTER (NOT is_kept AND has_id) AS replaced_rows
FROM logged
GROUP BY source, synced_day
