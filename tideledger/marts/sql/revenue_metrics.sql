-- uses: attribute_active_revenue
SELECT 'REVENUE' AS metric_group,
    if(grouping(owner_id) = 1, 'COMPANY', 'OWNER') AS dimension_type,
    if(grouping(owner_id) = 1, 'ALL', coalesce(owner_id, 'UNMATCHED')) AS dimension_value,
    unnest(['ACTIVE_MRR', 'ARR']) AS metric_name,
    unnest([sum(mrr_amount), 12 * sum(mrr_amount)])::DOUBLE AS metric_value,
    'USD' AS unit
FROM attribute_active_revenue
GROUP BY ROLLUP (owner_id)
