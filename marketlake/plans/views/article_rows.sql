-- The distinct news rows whose payload has an article id.
SELECT batch_id, seq, symbol, fetched_at, content, content ->> 'id' AS id
FROM (
    SELECT DISTINCT *, if(json_valid(payload), payload, NULL)::JSON -> 'content' AS content
    FROM news_feed
)
WHERE json_type(content, '$.id') = 'VARCHAR' AND (content ->> 'id') <> ''
