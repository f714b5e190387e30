-- Queued names against landings of the same name in any folder.
WITH pushed AS (
    SELECT file_name, count(*) AS n_pushes FROM queue_pushes GROUP BY 1
), landed AS (
    SELECT regexp_extract(path, '[^/]*$') AS file_name, count(DISTINCT landing_id) AS n_landings
    FROM lake_files GROUP BY 1
)
SELECT p.file_name, p.n_pushes, coalesce(l.n_landings, 0) AS n_landings,
       CASE WHEN coalesce(l.n_landings, 0) = 0 THEN 'never_landed'
            WHEN p.n_pushes > l.n_landings THEN 'pushed_twice' ELSE 'ok' END AS status
FROM pushed p LEFT JOIN landed l USING (file_name)
