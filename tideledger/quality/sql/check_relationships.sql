-- uses: build_boats, build_owners, latest_subscription_state, dedupe_work_orders
WITH children (relationship, value, has_parent) AS (
    SELECT 'booking_boat', hull_id, hull_id IN (SELECT hull_id FROM build_boats) FROM dedupe_bookings
    UNION ALL
    SELECT 'boat_owner', hull_id, hull_id IN (SELECT hull_id FROM build_owners) FROM build_boats
    UNION ALL
    SELECT 'subscription_owner', lower(customer_email) AS email, email IN (SELECT owner_email FROM build_owners)
    FROM latest_subscription_state
    UNION ALL
    SELECT 'work_order_service', lower({strip:raw_service_type}) AS match_key,
        match_key IN (SELECT lower({strip:raw_service_type}) FROM service_category_map)
    FROM dedupe_work_orders
    UNION ALL
    SELECT unnest(['booking_boat', 'boat_owner', 'subscription_owner', 'work_order_service']), NULL, NULL
)
SELECT relationship, count(value) AS checked_rows,
    count(value) FILTER (has_parent IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (has_parent IS NOT TRUE) AS orphan_values,
    orphan_rows = 0 AS passed
FROM children
GROUP BY relationship
