WITH states AS (
    SELECT symbol, cells, unnest([name[:-8] FOR name IN header IF suffix(name, '_record')]) AS dataset,
           '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AS clock
    FROM (SELECT * FROM export_lines QUALIFY count(*) OVER (PARTITION BY symbol) = 1)
)
SELECT symbol, dataset,
       CASE lower(cells[dataset || '_record']) WHEN 'true' THEN true WHEN 'false' THEN false END AS record,
       timezone('Asia/Kuala_Lumpur', try_cast(
           regexp_extract(cells[dataset || '_last_update'], clock || '(\.\d{1,6})?$') AS TIMESTAMP))
           AS last_update,
       try_cast(regexp_extract(cells[dataset || '_first_day'], clock || '[+-]\d\d:\d\d$') AS TIMESTAMPTZ)
           AS first_day,
       try_cast(regexp_extract(cells[dataset || '_last_day'], clock || '[+-]\d\d:\d\d$') AS TIMESTAMPTZ)
           AS last_day,
       try_cast(regexp_extract(cells[dataset || '_frequency'], '^\s*[+-]?\d+\s*$') AS BIGINT) AS minute_rows
FROM states
