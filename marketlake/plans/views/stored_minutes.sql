-- The last written version of each stored minute, with NaN as null and its local time.
SELECT symbol, ts, timezone(coalesce(zone, 'UTC'), ts) AS wall_time,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
       if(isnan(adj_close), NULL, adj_close) AS adj_close, volume, if(isnan(dividends), NULL, dividends) AS dividends
FROM minute_bars LEFT JOIN symbol_zones USING (symbol)
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) = 1
