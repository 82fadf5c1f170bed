SELECT symbol, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, arg_min(open, ts) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, ts) AS close, sum(volume)::BIGINT AS volume,
       count(*) AS bar_count
FROM (
    SELECT * FROM landed_bars WHERE dataset = 'minute_history' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY batch_id DESC, seq DESC) = 1
)
GROUP BY ALL
