-- uses: assign_booking_owners
WITH requested AS (
    SELECT if(regexp_full_match(given, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+'),
        lower(given), nullif(regexp_replace(given, '\D', '', 'g'), '')) AS contact
    FROM (SELECT {strip:raw_contact} AS given FROM erasure_requests)
), erased AS (
    FROM assign_booking_owners
    WHERE contact IN (FROM requested)
        OR owner_id IN (SELECT owner_id FROM assign_booking_owners WHERE contact IN (FROM requested))
), contacts AS (
    SELECT contact FROM erased UNION FROM requested
), erased_versions AS (
    SELECT record_id FROM stage_bookings
    WHERE booking_id IN (SELECT booking_id FROM erased) OR coalesce(customer_email, customer_phone) IN (FROM contacts)
), billed AS (
    FROM main.raw_subscription_events
    WHERE lower({strip:customer_email}) IN (FROM contacts WHERE contains(contact, '@'))
), raw_bookings AS (
    FROM main.raw_bookings ANTI JOIN erased_versions USING (record_id)
), raw_subscription_events AS (
    FROM main.raw_subscription_events AS event
    WHERE NOT EXISTS (FROM billed WHERE billed.record_id = event.record_id)
        AND NOT EXISTS (FROM billed WHERE billed.sub_id = event.sub_id)
)
SELECT * EXCLUDE (metric_id) FROM ({anew:build_executive_kpis})
UNION ALL
SELECT 'ERASURE', 'TABLE', table_name, 'ROWS_LEFT', row_count, 'COUNT'
FROM (VALUES
    ('raw_bookings', (SELECT count(*) FROM raw_bookings)),
    ('raw_subscription_events', (SELECT count(*) FROM raw_subscription_events)),
    ('bookings', (SELECT count(*) FROM raw_bookings)),
    ('boats', (SELECT count(*) FROM ({anew:build_boats}))),
    ('owners', (SELECT count(*) FROM ({anew:build_owners})))
) AS sizes (table_name, row_count)
