-- Column count, type, provider and owner of every table from its describe output.
WITH d AS (
    SELECT *, min(row_no) FILTER (WHERE col_name = '# Detailed Table Information')
                  OVER (PARTITION BY table_name) AS detail_from,
              min(row_no) FILTER (WHERE col_name = '')
                  OVER (PARTITION BY table_name) AS columns_end
    FROM table_details
)
SELECT table_name,
       count(*) FILTER (WHERE columns_end IS NULL OR row_no < columns_end) AS n_columns,
       arg_min(data_type, row_no) FILTER (WHERE row_no > detail_from AND col_name = 'Type') AS table_type,
       arg_min(data_type, row_no) FILTER (WHERE row_no > detail_from AND col_name = 'Provider') AS provider,
       arg_min(data_type, row_no) FILTER (WHERE row_no > detail_from AND col_name = 'Owner') AS owner
FROM d GROUP BY table_name
