-- The daily bars with a finite, positive price and close, and their return since the one before.
SELECT *, price / lag(price) OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS daily_return
FROM (SELECT symbol, bar_date, close, volume, coalesce(adj_close, close) AS price FROM stored_days)
WHERE isfinite(price) AND price > 0 AND isfinite(close) AND close > 0
