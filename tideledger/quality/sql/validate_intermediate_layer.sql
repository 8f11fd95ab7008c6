-- uses: build_owners, build_boats
SELECT *, failures = 0 AS passed FROM (VALUES
    ('owners', 'not_null', 'owner_id', (SELECT count(*) - count(owner_id) FROM build_owners)),
    ('owners', 'not_null', 'owner_name', (SELECT count(*) - count(owner_name) FROM build_owners)),
    ('owners', 'unique', 'owner_id',
        (SELECT count(*) FROM (SELECT 1 FROM build_owners GROUP BY owner_id HAVING count(owner_id) > 1))),
    ('boats', 'not_null', 'boat_id', (SELECT count(*) - count(boat_id) FROM build_boats)),
    ('boats', 'not_null', 'hull_id', (SELECT count(*) - count(hull_id) FROM build_boats)),
    ('boats', 'unique', 'boat_id',
        (SELECT count(*) FROM (SELECT 1 FROM build_boats GROUP BY boat_id HAVING count(boat_id) > 1))),
    ('boats', 'unique', 'hull_id',
        (SELECT count(*) FROM (SELECT 1 FROM build_boats GROUP BY hull_id HAVING count(hull_id) > 1)))
) AS checks (table_name, check_name, column_name, failures)
