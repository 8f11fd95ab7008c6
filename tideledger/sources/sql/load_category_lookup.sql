SELECT *,
    match_key IS NOT NULL AND count(DISTINCT standard_category) OVER (PARTITION BY match_key) > 1 AS ambiguous
FROM (
    SELECT nullif(entry.raw_service_type, '') AS raw_service_type,
        nullif(entry.standard_category, '') AS standard_category,
        lower({strip:nullif(entry.raw_service_type, '')}) AS match_key
    FROM service_category_map AS entry
)
