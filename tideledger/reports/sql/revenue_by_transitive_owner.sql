-- uses: booking_components, latest_subscription_state
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY component_id) AS size
    FROM booking_components JOIN assign_booking_owners USING (booking_id)
    WHERE scope = 'without stand-ins'
), emails AS (
    SELECT contact, min(component_id) AS component, min(size) AS size FROM members
    WHERE contact LIKE '%@%' GROUP BY contact HAVING count(DISTINCT name_key) <= 10
)
SELECT coalesce(component, 'UNMATCHED') AS component_id, coalesce(size, 0) AS bookings,
    count(*) AS subscriptions, sum(mrr_amount) AS active_mrr
FROM latest_subscription_state LEFT JOIN emails ON contact = lower(customer_email)
WHERE is_active
GROUP BY component, size
