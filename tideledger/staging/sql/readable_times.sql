-- Each time text of the raw reports and the synced subscriptions that can be read, with its instant.
-- uses: classified_records
SELECT written,
    timezone('UTC', TRY_CAST(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') AS TIMESTAMP))
        - to_minutes(coalesce(
            TRY_CAST(part.sign || '1' AS INT) * (TRY_CAST(part.hours AS INT) * 60 + TRY_CAST(part.minutes AS INT)), 0
        )) AS instant
FROM (
    SELECT written, regexp_extract(
        {strip:written},
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z| UTC|([+-])([01]\d):([0-5]\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM (
        SELECT created_at AS written FROM raw_work_orders
        UNION SELECT completed_at FROM raw_work_orders
        UNION SELECT json_extract_string(body, 'event_timestamp') FROM classified_records
    )
)
WHERE part.day >= '0001'
