SELECT symbol, strftime(bar_date, '%Y-%m-%d 00:00:00') AS bar_time, close, volume, adj_close
FROM stored_days WHERE bar_date BETWEEN DATE '2023-01-03' AND DATE '2024-01-02'
