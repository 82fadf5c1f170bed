WITH archive AS (
    SELECT regexp_extract(path, '([^/]+)\.json$', 1) AS symbol,
           try_cast(split_part(path, '/', 2) AS INT) AS year,
           try_cast(split_part(path, '/', 3) AS INT) AS month, try(decode(content)) AS text,
           if(json_valid(text), text, NULL)::JSON AS document
    FROM store_files
    WHERE regexp_full_match(path, 'info/\d{4}/\d\d/[^/]/[^/]+\.json')
      AND split_part(path, '/', 4) = left(split_part(path, '/', 5), 1)
), answers AS (
    SELECT 'exact' AS request, * FROM archive WHERE year = 2023 AND month = 6
    UNION ALL
    SELECT 'latest', * FROM archive
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY year DESC, month DESC) = 1
)
SELECT request, symbol, year, month, coalesce(json_type(document) = 'OBJECT', false) AS readable,
       if(json_type(document, '$.longName') = 'VARCHAR', document ->> 'longName', NULL) AS long_name,
       if(readable, text, NULL) AS payload
FROM answers
