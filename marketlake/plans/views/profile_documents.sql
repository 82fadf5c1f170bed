-- The distinct company profiles: JSON objects with at least one key.
SELECT batch_id, symbol, fetched_at, payload, document,
       batch_id = max(batch_id) OVER (PARTITION BY symbol) AS is_newest,
       if(json_type(document, '$.longName') = 'VARCHAR', document ->> 'longName', NULL) AS long_name,
       if(json_type(document, '$.sector') = 'VARCHAR', document ->> 'sector', NULL) AS sector,
       if(json_type(document, '$.industry') = 'VARCHAR', document ->> 'industry', NULL) AS industry
FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM info_feed)
WHERE json_type(document) = 'OBJECT' AND len(json_keys(document)) > 0
