SELECT booking_id::VARCHAR AS booking_id,
    record_id,
    {strip:customer_full_name} AS customer_full_name,
    if(is_email, lower(contact), NULL) AS customer_email,
    if(is_email, NULL, regexp_replace(contact, '\D', '', 'g')) AS customer_phone,
    {strip:boat_name} AS boat_name,
    upper(regexp_replace(hull_id, '[^[:alnum:]]', '', 'g')) AS hull_id,
    if(regexp_full_match(fee, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
        TRY_CAST(fee AS DECIMAL(31, 2)), NULL)::DECIMAL(38, 9) AS slip_fee,
    upper({strip:marina_code}) AS marina_code,
    synced_at
FROM (
    SELECT *,
        {strip:raw_contact} AS contact,
        regexp_full_match(contact, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+') AS is_email,
        {strip:translate(slip_fee, '$,', '')} AS fee
    FROM raw_bookings
)
