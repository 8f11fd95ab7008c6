-- Every subscription event, with whether it leaves its subscription active.
SELECT *,
    coalesce(NOT list_contains(['canceled', 'cancelled', 'churn', 'churned'], lower(event_type)), false) AS is_active
FROM raw_subscription_events
