-- Paths landed more than once, any folder.
WITH f AS (
    SELECT DISTINCT landing_id,
           regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?', '') AS path,
           modified_at, size_bytes
    FROM lake_files
)
SELECT path, count(*) AS n_landings, min(modified_at) AS first_at, max(modified_at) AS last_at,
       count(DISTINCT size_bytes) AS n_sizes
FROM f
GROUP BY path
HAVING count(*) > 1
