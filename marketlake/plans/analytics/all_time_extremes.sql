WITH running AS (
    SELECT symbol, bar_date, close, max(list_max(prices)) OVER so_far AS running_high,
           min(list_min(prices)) OVER so_far AS running_low
    FROM (
        SELECT *, [p FOR p IN [open, high, low, close] IF isfinite(p) AND p > 0] AS prices
        FROM daily_bars
    )
    WINDOW so_far AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT symbol, bar_date, running_high, running_low,
       coalesce(running_high > lag(running_high) OVER (PARTITION BY symbol ORDER BY bar_date), false)
           AS new_high,
       CASE WHEN isfinite(close) AND close > 0 THEN close / running_high - 1 END AS drawdown
FROM running
