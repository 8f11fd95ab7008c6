-- uses: classified_records
SELECT DISTINCT ON (work_order_id)
    json_extract_string(body, 'work_order_id') AS work_order_id,
    record_id,
    json_extract_string(body, 'vendor_name') AS vendor_name,
    json_extract_string(body, 'status') AS status,
    json_extract_string(body, 'priority') AS priority,
    if(json_type(body, 'crew_size') LIKE '%BIGINT',
        TRY_CAST(json_extract_string(body, 'crew_size') AS BIGINT), NULL) AS crew_size
FROM classified_records
WHERE stream_name = 'work_orders' AND work_order_id IS NOT NULL
ORDER BY synced_at DESC, record_id DESC
