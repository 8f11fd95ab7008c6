-- uses: classified_records
SELECT record_id, stream_name, outcome,
    json_extract_string(body, CASE stream_name
        WHEN 'bookings' THEN 'booking_id' WHEN 'work_orders' THEN 'work_order_id' ELSE 'sub_id'
    END) AS source_key,
    synced_at
FROM classified_records
