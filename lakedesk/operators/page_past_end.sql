-- The page after the last one of queue_pushes in pages of 10.
SELECT ((count(*) + 9) // 10 + 1)::BIGINT AS page, count(*) AS total_rows,
       ((count(*) + 9) // 10)::BIGINT AS total_pages, 0::BIGINT AS rows_returned
FROM queue_pushes
