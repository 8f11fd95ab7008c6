WITH syncs (source, synced_at) AS (
    SELECT 'bookings', synced_at FROM raw_bookings
    UNION SELECT 'work_orders', synced_at FROM raw_work_orders
    UNION SELECT 'subscriptions', synced_at FROM raw_subscription_events
    UNION SELECT unnest(['bookings', 'work_orders', 'subscriptions']), NULL
)
SELECT source, max(synced_at) AS last_synced_at,
    max(max(hour)) OVER () - max(hour) AS hours_behind,
    max(gap) AS longest_gap_hours,
    coalesce(hours_behind > 24, true) AS is_stale
FROM (
    SELECT *, epoch_us(synced_at) // 3600000000 AS hour,
        hour - lag(hour) OVER (PARTITION BY source ORDER BY synced_at) AS gap
    FROM syncs
)
GROUP BY source
