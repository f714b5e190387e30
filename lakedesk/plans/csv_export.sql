-- The first 10 pushes by push_id, as exported to CSV and read back.
SELECT * FROM queue_pushes ORDER BY push_id LIMIT 10
