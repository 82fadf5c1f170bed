-- The well-formed lines of the symbol exports, as a map from header name to text.
SELECT header, cells, cells['symbol'] AS symbol
FROM (
    SELECT header, map(header, [nullif(text, '\N') FOR text IN list_resize(fields, len(header))]) AS cells
    FROM (
        SELECT string_split(first_line, chr(9)) AS header, string_split(line, chr(9)) AS fields
        FROM text_lines
        WHERE regexp_full_match(path, 'registry/symbol_.*\.tsv') AND line_number > 1
    )
    WHERE len(fields) = len(header)
)
WHERE cells['symbol'] <> ''
