-- uses: build_executive_kpis
SELECT * FROM build_executive_kpis WHERE metric_group <> 'REVENUE'
