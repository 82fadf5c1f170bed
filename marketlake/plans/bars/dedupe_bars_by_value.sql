SELECT symbol, max(bar_date) AS bar_date, open, high, low, close, adj_close, volume, dividends,
       count(*) AS copies
FROM stored_days GROUP BY ALL
