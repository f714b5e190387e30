-- Folder and file name of every distinct path directly in an archive folder.
WITH p AS (
    SELECT DISTINCT regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?', '') AS path FROM lake_files
)
SELECT regexp_extract(path, '^/Files/(csv|json|pdf|xml)/[^/]+$', 1) AS folder,
       regexp_extract(path, '[^/]*$') AS filename
FROM p WHERE regexp_matches(path, '^/Files/(csv|json|pdf|xml)/[^/]+$')
