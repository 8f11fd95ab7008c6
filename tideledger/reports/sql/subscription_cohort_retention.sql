-- uses: month_end_states
SELECT cohort::DATE AS cohort_month, date_diff('month', cohort, month)::INT AS months_since,
    count(*) AS cohort_size, count(*) FILTER (is_active) AS active_subscriptions, sum(mrr) AS active_mrr,
    active_subscriptions / cohort_size AS retention
FROM (SELECT *, min(month) OVER (PARTITION BY sub_id) AS cohort FROM month_end_states WHERE sub_id IS NOT NULL)
WHERE month <= (SELECT max(event_timestamp) FROM subscription_events WHERE sub_id IS NOT NULL)
GROUP BY cohort, month
