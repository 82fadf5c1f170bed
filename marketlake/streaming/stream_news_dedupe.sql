-- Holds when the whole feed arrives in one increment, or in the order in which it was fetched.
SELECT id, batch_id,
       if(json_type(content, '$.title') = 'VARCHAR', content ->> 'title', NULL) AS title,
       min(fetched_at) OVER versions AS first_fetched_at,
       count(DISTINCT symbol) OVER versions AS symbol_count
FROM article_rows
WINDOW versions AS (PARTITION BY id)
QUALIFY row_number() OVER (versions ORDER BY batch_id, seq) = 1
