-- uses: stage_bookings, stage_work_orders
WITH converted (column_name, raw_value, is_lost, record_id, synced_at) AS (
    SELECT 'slip_fee', raw.slip_fee, staged.slip_fee IS NULL, record_id, raw.synced_at
    FROM raw_bookings AS raw JOIN stage_bookings AS staged USING (record_id)
    UNION ALL
    SELECT unnest(['hours_spent', 'created_at', 'completed_at']),
        unnest([raw.hours_spent, created_at, completed_at]),
        unnest([staged.hours_spent IS NULL, created_at_utc IS NULL, completed_at_utc IS NULL]),
        record_id, raw.synced_at
    FROM raw_work_orders AS raw JOIN stage_work_orders AS staged USING (record_id)
)
SELECT column_name, raw_value, count(DISTINCT record_id) AS records,
    min(synced_at) AS first_synced_at, max(synced_at) AS last_synced_at
FROM converted
WHERE is_lost AND {strip:raw_value} <> ''
GROUP BY column_name, raw_value
