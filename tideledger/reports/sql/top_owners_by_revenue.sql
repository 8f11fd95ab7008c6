-- uses: attribute_active_revenue
WITH company AS (SELECT nullif(sum(mrr_amount), 0) FROM attribute_active_revenue)
SELECT (row_number() OVER ranking)::INT AS position, *,
    active_mrr / (FROM company) AS share,
    sum(active_mrr) OVER ranking / (FROM company) AS running_share
FROM (
    SELECT owner_id, owner_name, count(*) AS subscriptions, sum(mrr_amount) AS active_mrr
    FROM attribute_active_revenue GROUP BY owner_id, owner_name
)
WHERE owner_id IS NOT NULL AND active_mrr IS NOT NULL
WINDOW ranking AS (ORDER BY active_mrr DESC, owner_id)
QUALIFY position <= 100
