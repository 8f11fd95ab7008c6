-- uses: subscription_events
SELECT DISTINCT ON (sub_id)
    sub_id, record_id, customer_email, plan_name, mrr_amount, event_type, event_timestamp, is_active
FROM subscription_events
ORDER BY event_timestamp DESC NULLS LAST, synced_at DESC, record_id DESC
