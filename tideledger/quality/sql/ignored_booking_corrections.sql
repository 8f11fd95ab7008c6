-- uses: stage_bookings
SELECT booking_id, column_name,
    first(value ORDER BY synced_at, record_id) AS kept_value,
    last(value ORDER BY synced_at, record_id) AS newest_value,
    max(synced_at) AS newest_synced_at
FROM (SELECT * REPLACE (slip_fee::DECIMAL(38, 2)::VARCHAR AS slip_fee) FROM stage_bookings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        customer_full_name, customer_email, customer_phone, boat_name, hull_id, slip_fee, marina_code))
WHERE booking_id IS NOT NULL
GROUP BY booking_id, column_name
HAVING kept_value IS DISTINCT FROM newest_value
