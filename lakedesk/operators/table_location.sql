-- Location of every table from its describe output (detailed section only).
WITH d AS (
    SELECT *, min(row_no) FILTER (WHERE col_name = '# Detailed Table Information')
                  OVER (PARTITION BY table_name) AS detail_from,
              min(row_no) FILTER (WHERE col_name = '' OR starts_with(col_name, '#'))
                  OVER (PARTITION BY table_name) AS columns_end
    FROM table_details
)
SELECT table_name,
       arg_min(data_type, row_no) FILTER (WHERE row_no > detail_from AND col_name = 'Location') AS location
FROM d GROUP BY table_name
