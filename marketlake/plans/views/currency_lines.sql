-- The usable lines of the currency files, with a map from header name to finite number.
SELECT path, line_number, regexp_extract(path, '([^/]+)\.csv$', 1) AS currency,
       try_cast(left(moment, 10) AS DATE) AS bar_date,
       fields[list_position(header, 'Volume')] AS volume,
       map(header, [if(isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
                    FOR text IN fields]) AS numbers
FROM (
    SELECT path, line_number, string_split(first_line, ',') AS header,
           string_split(line, ',') AS fields, fields[list_position(header, 'Date')] AS moment
    FROM text_lines
    WHERE regexp_full_match(path, 'currency/[^/]+/[^/]+\.csv') AND line_number > 1
)
WHERE len(fields) = len(header) AND try_cast(moment AS TIMESTAMPTZ) IS NOT NULL
  AND regexp_full_match(moment, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:\d\d')
