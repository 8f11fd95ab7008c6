-- uses: build_boats, build_owners, build_executive_kpis, sync_horizons
SELECT *, (SELECT of_all FROM sync_horizons) AS built_at FROM (
    SELECT 'boats' AS table_name, boat_id AS row_id, boat_name AS label, NULL::DOUBLE AS metric_value FROM build_boats
    UNION ALL SELECT 'owners', owner_id, owner_name, NULL FROM build_owners
    UNION ALL SELECT 'kpis', metric_id, metric_name, metric_value FROM build_executive_kpis
)
