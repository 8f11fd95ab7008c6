-- uses: attribute_active_revenue
SELECT owner_id, owner_name, bookings, boats, marinas,
    coalesce(fees, 0)::DECIMAL(38, 2) AS slip_fees,
    coalesce(subscriptions, 0) AS active_subscriptions,
    coalesce(mrr, 0) AS active_mrr
FROM build_owners
JOIN (
    SELECT owner_id, count(*) AS bookings, count(DISTINCT nullif(hull_id, '')) AS boats,
        count(DISTINCT nullif(marina_code, '')) AS marinas, sum(slip_fee) AS fees
    FROM assign_booking_owners JOIN dedupe_bookings USING (booking_id) GROUP BY owner_id
) USING (owner_id)
LEFT JOIN (
    SELECT owner_id, count(*) AS subscriptions, sum(mrr_amount) AS mrr FROM attribute_active_revenue GROUP BY owner_id
) USING (owner_id)
