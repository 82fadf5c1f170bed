-- Every kept value of every article row, with its path, the paths above it and its place in the text.
WITH RECURSIVE nodes AS (
    SELECT batch_id, seq, id, fetched_at, []::VARCHAR[] AS paths, []::BIGINT[] AS place,
           content AS node
    FROM article_rows
    UNION ALL
    SELECT batch_id, seq, id, fetched_at, paths || [concat_ws('_', paths[-1], name)],
           place || [number], child
    FROM (
        SELECT *, unnest(names) AS name, unnest(children) AS child,
               unnest(range(len(names))) AS number
        FROM (
            SELECT *, if(json_type(node) = 'ARRAY', ['0'], json_keys(node)) AS names,
                   if(json_type(node) = 'ARRAY', [node -> 0], json_extract(node, '$.*')) AS children
            FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')
        )
    )
)
SELECT batch_id, seq, id, fetched_at, paths, place, paths[-1] AS field, node ->> '$' AS value,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            ELSE 'number' END AS value_type
FROM nodes
WHERE json_type(node) NOT IN ('ARRAY', 'OBJECT', 'NULL') AND (node ->> '$') <> ''
