WITH newest AS (
    SELECT * FROM landed_bars WHERE dataset = 'history' AND NOT is_last
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY batch_id DESC, seq DESC) = 1
)
SELECT * FROM (
    SELECT symbol, bar_date, unnest(['open', 'high', 'low', 'close', 'volume']) AS field,
           unnest([s.open, s.high, s.low, s.close, s.volume]) AS old_value,
           unnest([n.open, n.high, n.low, n.close, n.volume]) AS new_value, batch_id
    FROM newest n JOIN stored_days s USING (symbol, bar_date)
)
WHERE old_value IS DISTINCT FROM new_value
