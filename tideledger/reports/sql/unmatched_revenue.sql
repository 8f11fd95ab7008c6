-- uses: attribute_active_revenue
SELECT email_key,
    CASE
        WHEN email_key IS NULL THEN 'NO_EMAIL'
        WHEN email_key IN (SELECT owner_email FROM build_owners) THEN 'PADDED'
        WHEN email_key IN (SELECT customer_email FROM dedupe_bookings) THEN 'LOST_IN_RESOLUTION'
        ELSE 'NEVER_BOOKED'
    END AS reason,
    count(*) AS subscriptions,
    sum(mrr_amount) AS active_mrr
FROM (SELECT *, nullif(lower({strip:customer_email}), '') AS email_key FROM attribute_active_revenue)
WHERE owner_id IS NULL
GROUP BY email_key
