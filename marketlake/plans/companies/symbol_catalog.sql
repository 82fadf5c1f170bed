SELECT symbol, upper(left(symbol, 1)) AS shard, s.delisted IS NOT TRUE AS active,
       coalesce(list(dataset ORDER BY dataset) FILTER (record), []) AS datasets,
       max(last_update) FILTER (record) AS last_update
FROM symbols s LEFT JOIN sync_state USING (symbol)
GROUP BY symbol, s.delisted
