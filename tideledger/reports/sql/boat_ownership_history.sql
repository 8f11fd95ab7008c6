-- uses: assign_booking_owners
WITH named AS (
    SELECT booking_id, hull_id, customer_full_name, synced_at::DATE AS day,
        if(count(DISTINCT name_key) OVER (PARTITION BY contact) > 10, NULL, contact) AS own_contact,
        regexp_extract_all(regexp_replace(regexp_replace(
            lower(customer_full_name), '(?s)[[:space:]](--|\().*', ''), '(?s)^([^,]*),(.*)', '\2 \1'), '[\pL\pN]+'
        ) AS written,
        [word FOR word, i IN written IF word NOT IN ('jr', 'sr', 'ii', 'iii') AND list_position(written, word) = i] AS w
    FROM assign_booking_owners JOIN dedupe_bookings USING (booking_id)
), clues AS (
    SELECT *, unnest([word FOR word IN w IF length(word) > 1]
        || [own_contact, w[1][1] || '<' || left(w[-1], 3), w[1][1] || '>' || right(w[-1], 3)]) AS clue
    FROM named WHERE length(hull_id) >= 8 AND len(w) > 0
), handovers AS (
    SELECT hull_id, day, first(customer_full_name ORDER BY length(customer_full_name) DESC, booking_id) AS owner_name
    FROM clues AS today
    WHERE NOT EXISTS (
        FROM clues AS earlier JOIN clues AS later USING (hull_id, clue)
        WHERE earlier.hull_id = today.hull_id AND earlier.day < today.day AND later.day >= today.day
    )
    GROUP BY hull_id, day
)
SELECT md5('boat|' || hull_id) AS boat_id, hull_id, row_number() OVER history AS period_no, owner_name,
    day AS valid_from, lead(day) OVER history AS valid_to
FROM handovers
WINDOW history AS (PARTITION BY hull_id ORDER BY day)
