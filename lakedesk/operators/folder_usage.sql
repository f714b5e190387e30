-- Current files and bytes directly in each lake folder.
WITH f AS (
    SELECT DISTINCT landing_id,
           regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?', '') AS path, modified_at, size_bytes
    FROM lake_files
), cur AS (
    SELECT * FROM f
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landing_id DESC) = 1
), usage AS (
    SELECT regexp_replace(path, '[^/]*$', '') AS folder, count(*) AS n_files, sum(size_bytes) AS n_bytes
    FROM cur GROUP BY 1
)
SELECT d.folder, coalesce(n_files, 0)::BIGINT AS n_files, coalesce(n_bytes, 0)::BIGINT AS n_bytes
FROM lake_folders d LEFT JOIN usage u USING (folder)
