-- The first UTC midnight after the last sync of each log, and of all three together.
-- A warehouse without any row counts as last synced at the start of 1970.
SELECT
    (SELECT date_trunc('day', max(synced_at)) FROM raw_bookings) + INTERVAL 1 DAY AS of_bookings,
    (SELECT date_trunc('day', max(synced_at)) FROM raw_work_orders) + INTERVAL 1 DAY AS of_work_orders,
    (SELECT date_trunc('day', coalesce(max(synced_at), to_timestamp(0))) FROM (
        SELECT synced_at FROM raw_bookings
        UNION ALL SELECT synced_at FROM raw_work_orders
        UNION ALL SELECT synced_at FROM raw_subscription_events
    )) + INTERVAL 1 DAY AS of_all
