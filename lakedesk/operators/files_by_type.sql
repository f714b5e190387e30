-- Distinct paths directly in each format's archive folder, sorted.
WITH p AS (
    SELECT DISTINCT regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?', '') AS path FROM lake_files
), hit AS (
    SELECT regexp_extract(path, '^/Files/(csv|json|pdf|xml)/[^/]+$', 1) AS folder, path
    FROM p WHERE regexp_matches(path, '^/Files/(csv|json|pdf|xml)/[^/]+$')
)
SELECT f.folder, coalesce(list(h.path ORDER BY h.path) FILTER (WHERE h.path IS NOT NULL), []::VARCHAR[]) AS paths
FROM (VALUES ('csv'), ('json'), ('pdf'), ('xml')) f(folder)
LEFT JOIN hit h USING (folder)
GROUP BY f.folder
