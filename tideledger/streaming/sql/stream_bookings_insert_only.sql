-- uses: dedupe_bookings
SELECT * FROM dedupe_bookings
