-- The lines of the store's text files, each with its file's first line.
SELECT path, lines[1] AS first_line, unnest(lines) AS line,
       unnest(range(1, len(lines) + 1)) AS line_number
FROM (SELECT path, string_split(try(decode(content)), chr(10)) AS lines FROM store_files)
