SELECT symbol, ts, open, high, low, close, volume, batch_id
FROM landed_bars JOIN minute_starts USING (symbol)
WHERE dataset = 'minute_history' AND ts >= start_ts AND ts < TIMESTAMPTZ '2024-03-16 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY batch_id DESC, seq DESC) = 1
