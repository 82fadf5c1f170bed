WITH entries AS (
    SELECT string_split(first_line, ',') AS header, string_split(line, ',') AS fields,
           [try_cast(regexp_extract(
                text, '^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?$')
                AS TIMESTAMPTZ) FOR text IN fields] AS times
    FROM text_lines
    WHERE regexp_full_match(path, 'registry/currencies_.*\.csv') AND line_number > 1
)
SELECT fields[list_position(header, 'symbol')] AS currency,
       max(times[list_position(header, 'last_update')]) AS last_update,
       max(times[list_position(header, 'last_day')]) AS last_day
FROM entries
WHERE len(fields) = len(header) AND currency <> ''
  AND lower(fields[list_position(header, 'record')]) = 'true'
  AND times[list_position(header, 'last_update')] < TIMESTAMPTZ '2024-03-11 00:00:00+00'
GROUP BY currency
