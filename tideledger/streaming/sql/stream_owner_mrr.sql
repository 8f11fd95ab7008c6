-- uses: attribute_active_revenue
SELECT coalesce(owner_id, 'UNMATCHED') AS owner_id, count(*) AS active_subscriptions,
    sum(mrr_amount) AS active_mrr, 12 * active_mrr AS arr
FROM attribute_active_revenue
GROUP BY 1
