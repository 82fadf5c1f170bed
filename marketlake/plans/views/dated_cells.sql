-- The distinct statement cells, with each label as a date where it is one.
SELECT DISTINCT * REPLACE (if(isnan(value), NULL, value) AS value),
       try_cast(regexp_extract(row_label, '^\d{4}-\d\d-\d\d$') AS DATE) AS row_date,
       try_cast(regexp_extract(col_label, '^\d{4}-\d\d-\d\d$') AS DATE) AS col_date
FROM statement_feed
