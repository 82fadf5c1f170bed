-- The distinct symbols of each kind of hand-typed list.
SELECT DISTINCT split_part(path, '/', 1) AS list,
       upper(regexp_replace(line, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS symbol
FROM text_lines
WHERE (path LIKE 'watch/%' OR path LIKE 'register/%') AND symbol <> ''
