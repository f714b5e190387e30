-- Total rows and pages of 10 of queue_pushes.
SELECT count(*) AS total_rows, ((count(*) + 9) // 10)::BIGINT AS total_pages FROM queue_pushes
