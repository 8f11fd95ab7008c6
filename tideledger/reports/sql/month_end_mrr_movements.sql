-- uses: month_end_states
SELECT month::DATE AS month,
    count(*) FILTER (is_active) AS active_subscriptions,
    sum(earlier) AS opening_mrr,
    sum(if(was_active, 0, mrr)) AS started_mrr,
    sum(if(was_active AND is_active, greatest(mrr - earlier, 0), 0)) AS expansion_mrr,
    sum(if(was_active AND is_active, greatest(earlier - mrr, 0), 0)) AS contraction_mrr,
    sum(if(is_active, 0, earlier)) AS ended_mrr,
    sum(mrr) AS closing_mrr
FROM (
    SELECT *, lag(is_active, 1, false) OVER life AS was_active, lag(mrr, 1, 0) OVER life AS earlier
    FROM month_end_states WINDOW life AS (PARTITION BY sub_id ORDER BY month)
)
GROUP BY 1
