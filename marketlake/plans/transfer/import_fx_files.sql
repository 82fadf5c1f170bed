SELECT currency, bar_date, numbers['Open'] AS open, numbers['High'] AS high, numbers['Low'] AS low,
       numbers['Close'] AS close,
       try_cast(regexp_extract(volume, '^\s*[+-]?\d+\s*$') AS BIGINT) AS volume,
       numbers['historical_max_ohlc'] AS running_high, numbers['historical_min_ohlc'] AS running_low
FROM currency_lines
QUALIFY row_number() OVER (PARTITION BY currency, bar_date ORDER BY path, line_number) = 1
