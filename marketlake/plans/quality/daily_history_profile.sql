SELECT symbol, count(*) AS row_count,
       count(*) FILTER (list_count([open, high, low, close, volume, dividends]) = 6) AS complete_rows,
       min(bar_date) FILTER (is_filled) AS first_day, max(bar_date) FILTER (is_filled) AS last_day,
       avg(volume) AS average_volume, stddev_samp(close) AS close_std,
       stddev_samp(volume) AS volume_std,
       coalesce(bool_or(open < 0 OR high < 0 OR low < 0 OR close < 0), false) AS contains_negative
FROM stored_days GROUP BY symbol
