SELECT m.*, d.close AS daily_close,
       CASE WHEN d.is_filled IS NULL THEN 'NO DAILY BAR'
            WHEN m.close IS NULL OR d.close IS NULL THEN 'NO CLOSE'
            WHEN m.close = d.close THEN 'MATCH' ELSE 'DIFFERENT' END AS status
FROM (
    SELECT symbol, wall_time::DATE AS bar_date, arg_min(open, ts) AS open, max(high) AS high,
           min(low) AS low, arg_max(close, ts) AS close, sum(volume)::BIGINT AS volume
    FROM stored_minutes GROUP BY ALL
) m
LEFT JOIN stored_days d USING (symbol, bar_date)
