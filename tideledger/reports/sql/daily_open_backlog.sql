-- uses: dedupe_work_orders
SELECT day, service_category,
    count(*) FILTER (opened_on = day) AS opened,
    count(*) FILTER (closed_on = day) AS closed,
    count(*) FILTER (opened_on <= day AND (closed_on <= day) IS NOT TRUE) AS open_orders
FROM (
    SELECT service_category, created_at_utc::DATE AS opened_on,
        if(status = 'COMPLETED', completed_at_utc::DATE, NULL) AS closed_on,
        unnest((
            SELECT generate_series(min(synced_at)::DATE, max(synced_at)::DATE, INTERVAL 1 DAY) FROM raw_work_orders
        ))::DATE AS day
    FROM dedupe_work_orders
    WHERE created_at_utc IS NOT NULL
        AND (status = 'IN PROGRESS' OR status = 'COMPLETED' AND completed_at_utc >= created_at_utc)
)
GROUP BY day, service_category
