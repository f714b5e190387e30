-- Request-style paging arguments checked, each valid page sized against lake_folders.
WITH pairs(page_text, size_text) AS (
    VALUES ('1', '10'), ('2', '10'), ('0', '10'), ('-1', '10'), ('abc', '10'), (' 3 ', '10'),
           ('1', '0'), ('1', 'x'), ('2.5', '10'), (NULL, NULL)
), parsed AS (
    SELECT page_text, size_text,
           CASE WHEN page_text IS NULL THEN 1
                WHEN regexp_matches(page_text, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(page_text) AS BIGINT) END AS p,
           CASE WHEN size_text IS NULL THEN 10
                WHEN regexp_matches(size_text, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(size_text) AS BIGINT) END AS s
    FROM pairs
), checked AS (
    SELECT *, coalesce(p >= 1 AND s >= 1, false) AS valid FROM parsed
)
SELECT page_text, size_text, valid,
       CASE WHEN valid THEN (p - 1) * s END AS offset_rows,
       CASE WHEN valid THEN least(s, greatest(0, (SELECT count(*) FROM lake_folders) - (p - 1) * s)) END AS rows_on_page
FROM checked
