-- uses: stage_bookings, stage_work_orders
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT record_id) AS versions,
    min(synced_at) AS first_synced_at, max(synced_at) AS last_synced_at
FROM (
    SELECT 'bookings' AS table_name, booking_id AS key_value, record_id, synced_at FROM stage_bookings
    UNION ALL SELECT 'work_orders', work_order_id, record_id, synced_at FROM stage_work_orders
)
GROUP BY table_name, key_value
HAVING count(key_value) > 1
