-- uses: unmatched_revenue
WITH trigrams AS (
    SELECT email, len(grams) AS size, unnest(grams) AS gram FROM (
        SELECT email, list_distinct([substr(email, start, 3) FOR start IN range(1, length(email) - 1)]) AS grams
        FROM (SELECT email_key AS email FROM unmatched_revenue UNION SELECT owner_email FROM build_owners)
    )
)
SELECT email_key, owner_id, owner_email, count(*) / (billed.size + owned.size - count(*)) AS similarity
FROM (FROM unmatched_revenue JOIN trigrams ON email = email_key) AS billed
JOIN (FROM build_owners JOIN trigrams ON email = owner_email) AS owned USING (gram)
GROUP BY email_key, owner_id, owner_email, billed.size, owned.size
HAVING similarity >= 0.75
