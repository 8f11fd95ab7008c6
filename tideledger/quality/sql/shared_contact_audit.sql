-- uses: assign_booking_owners
SELECT contact, match_rule AS contact_type, owner_id, count(*) AS bookings,
    count(DISTINCT name_key) AS name_keys, count(DISTINCT nullif(hull_id, '')) AS hulls
FROM assign_booking_owners JOIN dedupe_bookings USING (booking_id)
WHERE contact IS NOT NULL
GROUP BY contact, match_rule, owner_id
HAVING name_keys >= 3
