-- Current version of each landing-folder path and its number of versions.
WITH f AS (
    SELECT DISTINCT landing_id,
           regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?', '') AS path,
           modified_at, size_bytes
    FROM lake_files
)
SELECT path, landing_id, modified_at, size_bytes, n_versions
FROM (
    SELECT *, count(*) OVER (PARTITION BY path) AS n_versions,
           row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landing_id DESC) AS rn
    FROM f
    WHERE regexp_replace(path, '[^/]*$', '') = '/Files/multiple_files/'
)
WHERE rn = 1
