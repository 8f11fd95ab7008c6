-- One edit leaves the first or the last four of at least eight characters untouched.
-- uses: build_boats
WITH boats AS (
    SELECT hull_id, boat.boat_name, count(*) AS bookings, unnest([left(hull_id, 4), right(hull_id, 4)]) AS piece
    FROM build_boats AS boat JOIN dedupe_bookings USING (hull_id)
    WHERE length(hull_id) >= 8
    GROUP BY hull_id, boat.boat_name
)
SELECT DISTINCT a.hull_id AS hull_a, b.hull_id AS hull_b, a.bookings AS bookings_a, b.bookings AS bookings_b,
    coalesce(lower(a.boat_name) = lower(b.boat_name), false) AS same_name
FROM boats AS a JOIN boats AS b USING (piece)
WHERE a.hull_id < b.hull_id AND levenshtein(a.hull_id, b.hull_id) = 1
