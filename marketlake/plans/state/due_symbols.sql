SELECT dataset, symbol, row_number() OVER (PARTITION BY dataset ORDER BY symbol) AS position,
       last_update IS NULL AS never_fetched, next_update
FROM timed_state WHERE is_due
QUALIFY position <= 999999
