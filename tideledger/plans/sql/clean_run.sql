-- The gates' failed checks and the KPI rows of a run on clean records only.
-- uses: screened_records
WITH clean AS (FROM screened_records WHERE reasons = ''),
    raw_bookings AS (
        SELECT DISTINCT * FROM main.raw_bookings
        WHERE record_id IN (SELECT record_id FROM clean WHERE source = 'bookings')
    ),
    raw_work_orders AS (
        SELECT DISTINCT * FROM main.raw_work_orders
        WHERE record_id IN (SELECT record_id FROM clean WHERE source = 'work_orders')
    ),
    raw_subscription_events AS (
        SELECT DISTINCT * FROM main.raw_subscription_events
        WHERE record_id IN (SELECT record_id FROM clean WHERE source = 'subscriptions')
    )
FROM ({anew:failed_checks}) UNION ALL BY NAME FROM ({anew:build_executive_kpis})
