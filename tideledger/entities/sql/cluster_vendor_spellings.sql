-- uses: build_vendor_dimension
WITH RECURSIVE forms AS (
    SELECT vendor_name, jobs, lower({strip:vendor_name}) AS form FROM build_vendor_dimension WHERE form <> ''
), alphabet AS (
    -- DuckDB measures edits in bytes, so each letter in use is mapped to a one-byte character.
    SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code::INT), '' ORDER BY code) AS bytes
    FROM (
        SELECT letter, row_number() OVER () AS code
        FROM (SELECT DISTINCT unnest(regexp_extract_all(form, '(?s).')) AS letter FROM forms)
    )
), names AS (
    SELECT *, (SELECT translate(form, letters, bytes) FROM alphabet) AS narrow FROM forms
), links AS MATERIALIZED (
    SELECT a.vendor_name AS source, b.vendor_name AS target
    FROM names AS a JOIN names AS b ON levenshtein(a.narrow, b.narrow) <= 1
), reach AS (
    FROM links
    UNION SELECT reach.source, links.target FROM reach JOIN links ON links.source = reach.target
)
SELECT own.vendor_name, own.jobs,
    first(other.vendor_name ORDER BY other.jobs DESC, other.vendor_name) AS canonical_name,
    count(*) AS cluster_names,
    sum(other.jobs)::BIGINT AS cluster_jobs
FROM reach JOIN names AS own ON own.vendor_name = source JOIN names AS other ON other.vendor_name = target
GROUP BY own.vendor_name, own.jobs
