-- uses: dedupe_bookings
SELECT md5(concat('boat|', hull_id)) AS boat_id, hull_id,
    first(boat_name ORDER BY length(boat_name) DESC NULLS LAST, booking_id) AS boat_name
FROM dedupe_bookings
GROUP BY hull_id
