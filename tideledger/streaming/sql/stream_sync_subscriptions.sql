-- uses: readable_times
SELECT record_id,
    json_extract_string(body, 'sub_id') AS sub_id,
    json_extract_string(body, 'customer_email') AS customer_email,
    json_extract_string(body, 'plan_name') AS plan_name,
    if(regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
        TRY_CAST(amount AS DECIMAL(18, 2)), NULL) AS mrr_amount,
    json_extract_string(body, 'event_type') AS event_type,
    instant AS event_timestamp,
    synced_at
FROM (SELECT *, {strip:json_extract_string(body, 'mrr_amount')} AS amount FROM classified_records)
LEFT JOIN readable_times ON written = json_extract_string(body, 'event_timestamp')
WHERE stream_name = 'subscriptions' AND outcome = 'LOADED'
