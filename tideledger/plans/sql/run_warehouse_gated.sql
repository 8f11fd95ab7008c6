-- uses: failed_checks, clean_run
WITH steps AS (
    SELECT scenario, unnest(range(1, 8))::INT AS step_no, unnest([
        'ingest', 'staging', 'test_staging', 'intermediate', 'test_intermediate', 'marts', 'test_marts']) AS step
    FROM (VALUES ('raw'), ('clean')) AS scenarios (scenario)
), gates AS (
    SELECT 'raw' AS scenario, step_no, failed FROM failed_checks
    UNION ALL SELECT 'clean', step_no, failed FROM clean_run
)
SELECT scenario, step_no, step,
    CASE
        WHEN step_no > min(step_no) FILTER (failed > 0) OVER (PARTITION BY scenario) THEN 'SKIPPED'
        WHEN failed > 0 THEN 'FAILED'
        ELSE 'SUCCESS'
    END AS status,
    if(status = 'SKIPPED', NULL, failed) AS failed_checks
FROM steps LEFT JOIN gates USING (scenario, step_no)
