SELECT symbol, minutes || 'm' AS bar_interval,
       time_bucket(to_minutes(minutes), wall_time, TIMESTAMP '1900-01-01 09:30:00') AS bucket_start,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (SELECT *, unnest([2, 5, 15, 30, 60, 90]) AS minutes FROM stored_minutes)
GROUP BY ALL
