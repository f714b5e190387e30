-- Rows at stored positions 20 to 29 of queue_pushes (one file, read in order).
SELECT * FROM (SELECT *, (row_number() OVER () - 1)::BIGINT AS row_index FROM queue_pushes)
WHERE row_index >= 20 AND row_index < 30
