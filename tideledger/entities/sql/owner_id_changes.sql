-- uses: assign_booking_owners, sync_horizons
SELECT old_owner_id, new_owner_id, count(*) AS bookings,
    EXISTS (FROM assign_booking_owners WHERE owner_id = old_owner_id) AS old_id_survives
FROM (
    SELECT owner_id AS new_owner_id,
        md5(if(count(contact) OVER same_contact > 1,
            min(booking_id) OVER same_contact, hull_id || '|' || name_key)) AS old_owner_id
    FROM assign_booking_owners JOIN dedupe_bookings USING (booking_id)
    WHERE synced_at < (SELECT of_bookings - INTERVAL 30 DAY FROM sync_horizons)
    WINDOW same_contact AS (PARTITION BY contact)
)
WHERE old_owner_id IS DISTINCT FROM new_owner_id
GROUP BY old_owner_id, new_owner_id
