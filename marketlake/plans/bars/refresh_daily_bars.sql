SELECT * EXCLUDE (batch_id, seq)
FROM (
    SELECT symbol, bar_date, open, high, low, close, nullif(adj_close, close) AS adj_close, volume,
           dividends, batch_id, seq
    FROM landed_bars WHERE dataset = 'history' AND NOT is_last AND bar_date IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_filled) FROM stored_days
)
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_date ORDER BY batch_id DESC NULLS LAST, seq DESC) = 1
