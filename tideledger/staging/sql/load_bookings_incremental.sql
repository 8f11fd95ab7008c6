-- uses: dedupe_bookings, sync_horizons
SELECT *, (
    SELECT min(run_time)
    FROM (SELECT of_bookings - to_days(unnest([4, 2, 0])) AS run_time FROM sync_horizons)
    WHERE run_time > synced_at
) AS loaded_at
FROM dedupe_bookings
