-- Each subscription's state at the end of every month from its first event to the log's last.
-- uses: subscription_events
SELECT DISTINCT ON (sub_id, month) sub_id, month, is_active, if(is_active, coalesce(mrr_amount, 0), 0) AS mrr
FROM subscription_events
JOIN (
    SELECT unnest(generate_series(date_trunc('month', min(event_timestamp)), max(event_timestamp), INTERVAL 1 MONTH))
    FROM subscription_events
) AS calendar (month) ON event_timestamp < month + INTERVAL 1 MONTH
ORDER BY event_timestamp DESC, synced_at DESC, record_id DESC
