WITH kept AS (
    SELECT DISTINCT regexp_extract(path, '([^/]+)\.csv$', 1) AS symbol, split_part(line, ',', 2) AS id
    FROM text_lines
    WHERE regexp_full_match(path, 'news/[^/]+/[^/]+\.csv') AND line_number > 1
      AND regexp_full_match(line, '[^,]*,[^,]+')
)
SELECT *, false AS is_new FROM kept
UNION ALL
SELECT *, true FROM (SELECT symbol, id FROM article_rows EXCEPT SELECT * FROM kept)
