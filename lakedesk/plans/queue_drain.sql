-- Run and last-in-first-out take order of every push.
WITH runs AS (
    SELECT request_id, max(pushed_at) AS run_at FROM queue_pushes GROUP BY 1
), taken AS (
    SELECT p.push_id, p.queue, p.pushed_at, r.request_id AS run_request_id
    FROM queue_pushes p JOIN runs r ON r.run_at >= p.pushed_at
    QUALIFY row_number() OVER (PARTITION BY p.push_id ORDER BY r.run_at, r.request_id) = 1
)
SELECT push_id, queue, run_request_id,
       (row_number() OVER (PARTITION BY run_request_id, queue ORDER BY pushed_at DESC, push_id DESC))::INTEGER AS take_order
FROM taken
