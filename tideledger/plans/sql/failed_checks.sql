-- How many checks fail in each of the three gates.
-- uses: validate_staging_layer, validate_intermediate_layer, validate_mart_layer
SELECT 3 AS step_no, count(*) AS failed FROM validate_staging_layer WHERE NOT passed
UNION ALL SELECT 5, count(*) FROM validate_intermediate_layer WHERE NOT passed
UNION ALL SELECT 7, count(*) FROM validate_mart_layer WHERE NOT passed
