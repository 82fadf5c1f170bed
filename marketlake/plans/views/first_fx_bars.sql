-- The first finished version of each currency's bar for each date.
SELECT regexp_replace(symbol, '=X$', '') AS currency, bar_date, open, high, low, close
FROM landed_bars
WHERE dataset = 'currency' AND NOT is_last AND bar_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency, bar_date ORDER BY batch_id, seq) = 1
