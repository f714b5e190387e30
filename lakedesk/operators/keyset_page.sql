-- The 10 rows after the 20th smallest push_id.
SELECT * FROM queue_pushes
WHERE push_id > (SELECT push_id FROM queue_pushes ORDER BY push_id LIMIT 1 OFFSET 19)
ORDER BY push_id LIMIT 10
