-- uses: cluster_vendor_spellings
WITH renamed AS (
    SELECT orders.* REPLACE (coalesce(canonical_name, vendor_name) AS vendor_name)
    FROM dedupe_work_orders AS orders LEFT JOIN cluster_vendor_spellings USING (vendor_name)
)
FROM (
    WITH dedupe_work_orders AS (FROM renamed)
    FROM ({anew:vendor_utilization_metrics given dedupe_work_orders})
    UNION ALL FROM ({anew:vendor_response_metrics given dedupe_work_orders})
)
