-- Queue of each landing file by extension; null means skipped.
WITH f AS (
    SELECT DISTINCT landing_id,
           regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?', '') AS path,
           modified_at, size_bytes, content
    FROM lake_files
), cur AS (
    SELECT * FROM f
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landing_id DESC) = 1
), landing AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS name,
           lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) AS format
    FROM cur
    WHERE regexp_replace(path, '[^/]*$', '') = '/Files/multiple_files/'
)
SELECT path, format AS ext,
       CASE WHEN format IN ('csv', 'json', 'xml', 'pdf') THEN format || 'files' END AS queue
FROM landing
