-- The stored daily bars with NaN as null. `is_filled` marks those that hold any value.
SELECT *, coalesce(open, high, low, close, adj_close, volume, dividends) IS NOT NULL AS is_filled
FROM (
    SELECT symbol, bar_date, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
           if(isnan(adj_close), NULL, adj_close) AS adj_close, volume, if(isnan(dividends), NULL, dividends) AS dividends
    FROM daily_bars
)
