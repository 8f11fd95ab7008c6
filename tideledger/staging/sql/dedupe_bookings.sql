-- uses: stage_bookings
SELECT DISTINCT ON (booking_id) * FROM stage_bookings
WHERE booking_id IS NOT NULL
ORDER BY synced_at, record_id
