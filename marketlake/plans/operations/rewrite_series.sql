WITH marked AS (
    SELECT symbol, seq, ts, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
           if(isnan(adj_close), NULL, adj_close) AS adj_close, volume,
           if(isnan(dividends), NULL, dividends) AS dividends,
           CASE WHEN symbol NOT IN (SELECT symbol FROM sync_state WHERE dataset = 'minute_history' AND record)
                THEN 'skipped'
                WHEN min(volume) OVER (PARTITION BY symbol) < 0 THEN 'failed' ELSE 'rewritten' END AS status
    FROM minute_bars
), filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts) AS price
    FROM (
        SELECT * FROM marked WHERE status = 'rewritten' AND ts IS NOT NULL
        QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)
    )
)
SELECT * FROM marked WHERE status <> 'rewritten'
UNION ALL
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1, ts, coalesce(open, price),
       coalesce(high, price), coalesce(low, price), price, adj_close, volume, dividends, status
FROM filled WHERE price IS NOT NULL
