-- Each record of the sync feed once, with what becomes of it.
SELECT DISTINCT *,
    CASE
        WHEN stream_name NOT IN ('bookings', 'work_orders', 'subscriptions') THEN 'UNKNOWN_STREAM'
        WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN 'LOADED'
        ELSE 'MALFORMED'
    END AS outcome,
    CASE WHEN outcome = 'LOADED' THEN TRY_CAST(payload AS JSON) END AS body
FROM sync_feed
