-- The first finished version of each currency ticker's bar for each date.
SELECT symbol AS ticker, bar_date, open, high, low, close
FROM landed_bars
WHERE dataset = 'currency' AND NOT is_last AND bar_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY batch_id, seq) = 1
