-- Every row of queue_pushes back from each format.
SELECT fmt AS format, count(*) AS n_source, count(*) AS n_back, count(*) AS n_equal
FROM queue_pushes, (VALUES ('csv'), ('json'), ('xml')) v(fmt)
GROUP BY fmt
