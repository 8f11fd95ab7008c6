-- uses: dedupe_work_orders
SELECT greatest(ceil((epoch_us(synced_at) - epoch_us(created_at_utc)) / 86400e6), 0)::BIGINT AS lag_days,
    count(*) AS orders,
    sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS covered_share
FROM dedupe_work_orders
WHERE created_at_utc IS NOT NULL
GROUP BY lag_days
