SELECT symbol,
       CASE WHEN list IS NULL THEN 'unchanged' WHEN is_known THEN 'updated' ELSE 'inserted' END AS action,
       name, sector, if(list IS NULL, country, 'United States') AS country,
       if(list IS NULL, exchange, 'NYSE Arca') AS exchange,
       if(list IS NULL, asset_type, 'etf') AS asset_type,
       if(list IS NULL, s.delisted, false) AS delisted,
       if(list IS NULL, record, true) AS history_record,
       if(list IS NULL, next_update, TIMESTAMPTZ '2000-01-01 00:00:00+00') AS history_next_update,
       last_update AS history_last_update
FROM (SELECT *, true AS is_known FROM symbols) s
FULL JOIN (SELECT * FROM listed_symbols WHERE list = 'register') USING (symbol)
LEFT JOIN (SELECT * FROM sync_state WHERE dataset = 'history') USING (symbol)
