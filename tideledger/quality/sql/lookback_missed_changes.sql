-- uses: load_work_orders_incremental, dedupe_work_orders
SELECT work_order_id, if(stored.record_id IS NULL, 'MISSING', 'STALE') AS problem,
    stored.record_id AS stored_record_id, stored.status AS stored_status,
    latest.record_id AS latest_record_id, latest.status AS latest_status, latest.created_at_utc
FROM dedupe_work_orders AS latest LEFT JOIN load_work_orders_incremental AS stored USING (work_order_id)
WHERE stored.record_id IS DISTINCT FROM latest.record_id
