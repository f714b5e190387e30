-- Registration plan: every located table under the same name in spark_catalog.
WITH d AS (
    SELECT *, min(row_no) FILTER (WHERE col_name = '# Detailed Table Information')
                  OVER (PARTITION BY table_name) AS detail_from,
              min(row_no) FILTER (WHERE col_name = '' OR starts_with(col_name, '#'))
                  OVER (PARTITION BY table_name) AS columns_end
    FROM table_details
), t AS (
    SELECT table_name,
           arg_min(data_type, row_no) FILTER (WHERE row_no > detail_from AND col_name = 'Location') AS location
    FROM d GROUP BY table_name
), named AS (
    SELECT table_name, location,
           'spark_catalog.' || split_part(table_name, '.', 2) || '.'
               || substr(table_name, length(split_part(table_name, '.', 1)) + length(split_part(table_name, '.', 2)) + 3) AS target
    FROM t
)
SELECT table_name, target, location,
       CASE WHEN location IS NULL THEN 'no_location'
            WHEN target IN (SELECT table_name FROM table_details) THEN 'exists'
            ELSE 'registered' END AS status
FROM named
