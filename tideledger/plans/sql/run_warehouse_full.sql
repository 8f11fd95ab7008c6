-- uses: load_category_lookup, validate_staging_layer, validate_intermediate_layer, validate_mart_layer
SELECT table_name, layer, row_count, count(passed) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed,
    coalesce(sum(failures), 0)::BIGINT AS failures
FROM (VALUES
    ('category_lookup', 'lookup', (SELECT count(*) FROM load_category_lookup)),
    ('bookings', 'staging', (SELECT count(*) FROM stage_bookings)),
    ('work_orders', 'staging', (SELECT count(*) FROM stage_work_orders)),
    ('boats', 'intermediate', (SELECT count(*) FROM build_boats)),
    ('owners', 'intermediate', (SELECT count(*) FROM build_owners)),
    ('kpis', 'marts', (SELECT count(*) FROM build_executive_kpis))
) AS built (table_name, layer, row_count)
LEFT JOIN (
    FROM validate_staging_layer UNION ALL FROM validate_intermediate_layer UNION ALL FROM validate_mart_layer
) USING (table_name)
GROUP BY table_name, layer, row_count
