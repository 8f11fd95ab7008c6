-- uses: dedupe_bookings
SELECT booking_id, contact, name_key,
    CASE
        WHEN count(contact) OVER same_contact > 1 THEN if(customer_email IS NULL, 'PHONE', 'EMAIL')
        WHEN hull_id IS NULL OR name_key IS NULL THEN 'NONE'
        ELSE 'HULL_NAME'
    END AS match_rule,
    if(match_rule IN ('EMAIL', 'PHONE'), min(booking_id) OVER same_contact, hull_id || '|' || name_key) AS owner_key,
    md5(owner_key) AS owner_id
FROM (
    SELECT *,
        coalesce(customer_email, nullif(customer_phone, '')) AS contact,
        lower(regexp_split_to_array(nullif(customer_full_name, ''), '[[:space:]]')[-1])
            || '_' || lower(customer_full_name[1]) AS name_key
    FROM dedupe_bookings
)
WINDOW same_contact AS (PARTITION BY contact)
