-- uses: classified_records
SELECT stream_name, field_name,
    count(*) AS records,
    count(json_extract_string(body, '/' || field_name)) AS filled_records,
    min(synced_at) AS first_synced_at,
    max(synced_at) AS last_synced_at,
    stream_name || '.' || field_name NOT IN (
        SELECT 'bookings.' || column_name FROM (DESCRIBE raw_bookings)
        UNION SELECT 'work_orders.' || column_name FROM (DESCRIBE raw_work_orders)
        UNION SELECT 'subscriptions.' || column_name FROM (DESCRIBE raw_subscription_events)
    ) AS is_new
FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS field_name FROM classified_records)
GROUP BY stream_name, field_name
