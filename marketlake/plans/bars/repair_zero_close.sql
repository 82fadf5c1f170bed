SELECT * EXCLUDE (batch_id, seq)
FROM (
    SELECT symbol, bar_date, true AS replaced, open, high, low, close,
           nullif(adj_close, close) AS adj_close, volume, dividends, batch_id, seq
    FROM landed_bars WHERE dataset = 'history'
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_filled), false AS replaced FROM stored_days
)
SEMI JOIN (SELECT symbol, bar_date FROM daily_bars WHERE close = 0) USING (symbol, bar_date)
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_date ORDER BY batch_id DESC NULLS LAST, seq DESC) = 1
