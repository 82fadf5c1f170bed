SELECT * EXCLUDE (seq)
FROM (
    SELECT symbol, dataset, if(dataset = 'history', bar_date::TIMESTAMPTZ, ts) AS ts, batch_id, seq,
           open, high, low, close, volume
    FROM landed_bars
    WHERE ts IS NOT NULL
      AND ((dataset = 'history' AND NOT is_last) OR (dataset = 'minute_history' AND NOT (is_last AND is_today)))
    UNION ALL
    SELECT symbol, 'history', bar_date::TIMESTAMPTZ, NULL, NULL, open, high, low, close, volume FROM stored_days
    UNION ALL
    SELECT symbol, 'minute_history', ts, NULL, NULL, open, high, low, close, volume FROM stored_minutes
)
QUALIFY row_number() OVER (PARTITION BY symbol, dataset, ts ORDER BY batch_id DESC NULLS LAST, seq DESC) = 1
