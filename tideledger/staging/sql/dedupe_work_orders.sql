-- uses: stage_work_orders
SELECT DISTINCT ON (work_order_id) * FROM stage_work_orders
WHERE work_order_id IS NOT NULL
ORDER BY synced_at DESC, record_id DESC
