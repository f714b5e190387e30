-- Page 3 of 10 of queue_pushes in push_id order.
SELECT *, (row_number() OVER (ORDER BY push_id))::BIGINT AS position
FROM queue_pushes ORDER BY push_id LIMIT 10 OFFSET 20
