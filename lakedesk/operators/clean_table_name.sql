-- Safe table name derived from each landed CSV file's name.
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
), named AS (
    SELECT path,
           regexp_replace(regexp_replace(name, '([^.])\.[^.]*$', '\1'), '[^\p{L}\p{N}_]', '', 'g') AS c
    FROM landing WHERE format = 'csv'
)
SELECT path,
       CASE WHEN c = '' THEN NULL WHEN regexp_matches(c, '^\p{L}') THEN c ELSE 'tbl_' || c END AS table_name
FROM named
