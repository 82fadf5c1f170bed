SELECT symbol, strftime(bar_date, '%Y-%m-%d 00:00:00') AS bar_time, open, high, low, close, adj_close,
       volume, dividends
FROM stored_days
