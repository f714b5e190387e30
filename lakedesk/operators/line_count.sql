-- Lines (split at LF) of each landed CSV file.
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
), t AS (SELECT path, decode(content) AS text FROM landing WHERE format = 'csv')
SELECT path,
       CASE WHEN text IS NULL THEN NULL
            ELSE length(text) - length(replace(text, chr(10), ''))
                 + CASE WHEN text <> '' AND NOT ends_with(text, chr(10)) THEN 1 ELSE 0 END END::BIGINT AS n_lines
FROM t
