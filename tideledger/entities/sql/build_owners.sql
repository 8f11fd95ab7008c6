-- uses: assign_booking_owners
SELECT owner_id,
    first(customer_full_name ORDER BY length(customer_full_name) DESC NULLS LAST, booking_id) AS owner_name,
    max(customer_email) AS owner_email,
    max(nullif(customer_phone, '')) AS owner_phone,
    max(hull_id) AS hull_id
FROM assign_booking_owners JOIN dedupe_bookings USING (booking_id)
WHERE owner_id IS NOT NULL
GROUP BY owner_id
