SELECT symbol, first_ts, last_ts, coalesce(sum(missing_minutes), 0)::BIGINT AS missing_count,
       list_sort(flatten(list(generate_series(
           gap_start, least(gap_end, gap_start + INTERVAL 4 MINUTES), INTERVAL 1 MINUTE))))[:5]
           AS first_missing
FROM (SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM minute_bars GROUP BY symbol)
LEFT JOIN grid_gaps USING (symbol)
WHERE first_ts IS NOT NULL
GROUP BY symbol, first_ts, last_ts
