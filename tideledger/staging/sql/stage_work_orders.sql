-- uses: readable_times
SELECT work_order_id, record_id, vendor_name, raw_service_type,
    coalesce((
        SELECT min(nullif(entry.standard_category, '')) FROM service_category_map AS entry
        WHERE entry.raw_service_type <> '' AND lower({strip:entry.raw_service_type}) = report.match_key
    ), 'Unknown') AS service_category,
    if(regexp_full_match(hours, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(hours AS DOUBLE)),
        TRY_CAST(hours AS DOUBLE), NULL) AS hours_spent,
    upper(status) AS status,
    created.instant AS created_at_utc,
    completed.instant AS completed_at_utc,
    synced_at
FROM (
    SELECT *, {strip:hours_spent} AS hours, lower({strip:raw_service_type}) AS match_key FROM raw_work_orders
) AS report
LEFT JOIN readable_times AS created ON created.written = created_at
LEFT JOIN readable_times AS completed ON completed.written = completed_at
