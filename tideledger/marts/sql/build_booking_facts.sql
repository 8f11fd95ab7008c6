-- uses: assign_booking_owners, build_boats
SELECT booking_id, owner_id, boat_id, marina_code, slip_fee, synced_at::DATE AS synced_day
FROM dedupe_bookings
JOIN assign_booking_owners USING (booking_id)
LEFT JOIN (FROM build_boats WHERE hull_id <> '') USING (hull_id)
