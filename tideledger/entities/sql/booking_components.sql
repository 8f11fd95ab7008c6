-- Each booking's least linked booking: among 'all', among the 'earlier' ones, and 'without stand-ins'.
-- uses: assign_booking_owners, sync_horizons
WITH RECURSIVE members AS (
    SELECT scope, booking_id,
        unnest([if(scope = 'without stand-ins' AND names > 10, NULL, 'c' || contact),
            'h' || hull_id || '|' || name_key]) AS link
    FROM (
        SELECT *, unnest(['all', 'earlier', 'without stand-ins']) AS scope
        FROM (SELECT *, count(DISTINCT name_key) OVER (PARTITION BY contact) AS names FROM assign_booking_owners)
        JOIN dedupe_bookings USING (booking_id)
    )
    WHERE scope <> 'earlier' OR synced_at < (SELECT of_bookings - INTERVAL 30 DAY FROM sync_horizons)
), spokes AS (
    SELECT scope, booking_id AS source, min(booking_id) OVER (PARTITION BY scope, link) AS target
    FROM members WHERE link IS NOT NULL
), edges AS MATERIALIZED (
    FROM spokes UNION SELECT scope, target, source FROM spokes
), labels (scope, booking_id, component_id) USING KEY (scope, booking_id) AS (
    SELECT DISTINCT scope, booking_id, booking_id FROM members
    UNION ALL
    SELECT edges.scope, target, min(fresh.component_id)
    FROM labels AS fresh
    JOIN edges ON edges.scope = fresh.scope AND source = fresh.booking_id
    JOIN recurring.labels AS known ON known.scope = edges.scope AND known.booking_id = target
    WHERE fresh.component_id < known.component_id
    GROUP BY edges.scope, target
)
FROM labels
