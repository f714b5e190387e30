-- Page 1 of 100 data lines of every landed CSV file, split at commas without quoting.
WITH f AS (
    SELECT DISTINCT landing_id,
           regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?', '') AS path,
           modified_at, size_bytes, content
    FROM lake_files
), cur AS (
    SELECT * FROM f
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landing_id DESC) = 1
), landing AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS name,
           lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) AS format
    FROM cur
    WHERE regexp_replace(path, '[^/]*$', '') = '/Files/multiple_files/'
), t AS (
    SELECT path, decode(content) AS text FROM landing WHERE format = 'csv' AND content IS NOT NULL
), l AS (
    SELECT path,
           CASE WHEN text = '' THEN []::VARCHAR[]
                WHEN ends_with(text, chr(10)) THEN string_split(text, chr(10))[1:-2]
                ELSE string_split(text, chr(10)) END AS lines
    FROM t
), numbered AS (
    SELECT path, lines, generate_subscripts(lines, 1) AS i FROM l
)
SELECT path, (i - 1)::BIGINT AS line_no,
       string_split(regexp_replace(lines[i], '^[ \t\r]+|[ \t\r]+$', '', 'g'), ',') AS cells,
       ceil(greatest(len(lines) - 1, 0) / 100.0)::BIGINT AS total_pages
FROM numbered
WHERE i BETWEEN 2 AND 101
