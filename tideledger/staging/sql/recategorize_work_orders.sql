-- uses: dedupe_work_orders
WITH service_category_map AS (FROM revised_category_map)
SELECT revised.*, earlier.service_category AS previous_category,
    bool_or(revised.service_category <> earlier.service_category)
        OVER (PARTITION BY revised.created_at_utc::DATE) AS day_rewritten
FROM ({anew:dedupe_work_orders}) AS revised JOIN dedupe_work_orders AS earlier USING (work_order_id)
