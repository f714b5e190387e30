-- Files, bytes and oldest and newest version time waiting in the landing folder per route.
WITH f AS (
    SELECT DISTINCT landing_id,
           regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?', '') AS path, modified_at, size_bytes
    FROM lake_files
), cur AS (
    SELECT * FROM f
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landing_id DESC) = 1
), landing AS (
    SELECT *, lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) AS format
    FROM cur WHERE regexp_replace(path, '[^/]*$', '') = '/Files/multiple_files/'
), per AS (
    SELECT CASE WHEN format IN ('csv', 'json', 'xml', 'pdf') THEN format ELSE 'skipped' END AS route,
           count(*) AS n_files, sum(size_bytes) AS n_bytes, min(modified_at) AS oldest_at, max(modified_at) AS newest_at
    FROM landing GROUP BY 1
)
SELECT r.route, coalesce(n_files, 0)::BIGINT AS n_files, coalesce(n_bytes, 0)::BIGINT AS n_bytes, oldest_at, newest_at
FROM (VALUES ('csv'), ('json'), ('pdf'), ('xml'), ('skipped')) r(route)
LEFT JOIN per USING (route)
