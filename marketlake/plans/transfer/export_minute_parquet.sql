SELECT symbol, ts, strftime(wall_time, '%Y-%m-%d %H:%M:%S') AS local_time,
       if(isnan(close), NULL, close) AS close, volume
FROM (
    SELECT *, timezone(coalesce(zone, 'UTC'), ts) AS wall_time
    FROM minute_bars LEFT JOIN symbol_zones USING (symbol)
)
WHERE wall_time BETWEEN TIMESTAMP '2024-03-07 09:45:00' AND TIMESTAMP '2024-03-12 00:00:00'
