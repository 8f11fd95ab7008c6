-- Every record that counts, with the rules that it breaks; none for a clean one.
-- uses: dedupe_bookings, dedupe_work_orders, latest_subscription_state
SELECT 'bookings' AS source, record_id, concat_ws(',',
    if(booking_id IS NULL, 'booking_id', NULL),
    if(customer_full_name IS NULL, 'customer_full_name', NULL),
    if(hull_id IS NULL, 'hull_id', NULL),
    if(slip_fee IS NULL, 'slip_fee', NULL)) AS reasons
FROM (FROM dedupe_bookings UNION FROM stage_bookings WHERE booking_id IS NULL)
UNION ALL
SELECT 'work_orders', record_id, concat_ws(',',
    if(status NOT IN ('COMPLETED', 'IN PROGRESS'), 'bad_status', NULL),
    if(status = 'COMPLETED' AND (completed_at_utc >= created_at_utc) IS NOT TRUE, 'bad_times', NULL),
    if(created_at_utc IS NULL, 'created_at_utc', NULL),
    if(hours_spent IS NULL, 'hours_spent', NULL),
    if(vendor_name IS NULL, 'vendor_name', NULL),
    if(work_order_id IS NULL, 'work_order_id', NULL))
FROM (FROM dedupe_work_orders UNION FROM stage_work_orders WHERE work_order_id IS NULL)
UNION ALL
SELECT 'subscriptions', record_id, if(mrr_amount IS NULL, 'mrr_amount', '')
FROM latest_subscription_state WHERE is_active
