WITH bases AS (
    SELECT * FROM currency_lines
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY path DESC, line_number DESC) = 1
)
SELECT currency, b.bar_date,
       max(greatest(open, high, low, close, numbers['historical_max_ohlc'])) OVER so_far AS running_high,
       min(least(open, high, low, close, numbers['historical_min_ohlc'])) OVER so_far AS running_low
FROM bases JOIN first_ticker_bars b ON ticker = currency || '=X' AND b.bar_date > bases.bar_date
WINDOW so_far AS (PARTITION BY currency ORDER BY b.bar_date)
