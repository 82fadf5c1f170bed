SELECT * EXCLUDE (batch_id, seq)
FROM (
    SELECT symbol, ts, open, high, low, close, adj_close, volume, dividends, batch_id, seq
    FROM landed_bars
    WHERE dataset = 'minute_history' AND NOT (is_last AND is_today) AND ts IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (wall_time) FROM stored_minutes
)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY batch_id DESC NULLS LAST, seq DESC) = 1
