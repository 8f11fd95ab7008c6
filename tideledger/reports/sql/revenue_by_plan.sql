-- uses: latest_subscription_state
SELECT lower({strip:plan_name}) AS plan,
    count(*) FILTER (is_active) AS active_subscriptions,
    count(*) FILTER (NOT is_active) AS inactive_subscriptions,
    sum(mrr_amount) FILTER (is_active) AS active_mrr,
    12 * active_mrr AS arr,
    avg(mrr_amount) FILTER (is_active) AS avg_mrr
FROM latest_subscription_state
GROUP BY plan
