-- uses: subscription_events
WITH moments AS (
    SELECT DISTINCT ON (sub_id, event_timestamp) *, (plan_name, mrr_amount, is_active) AS state
    FROM subscription_events
    WHERE sub_id IS NOT NULL AND event_timestamp IS NOT NULL
    ORDER BY synced_at DESC, record_id DESC
), starts AS (
    FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sub_id ORDER BY event_timestamp)
)
SELECT sub_id, event_timestamp AS valid_from,
    lead(event_timestamp) OVER (PARTITION BY sub_id ORDER BY event_timestamp) AS valid_to,
    plan_name, mrr_amount, is_active
FROM starts
