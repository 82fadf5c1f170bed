WITH bars AS (
    SELECT symbol, 'history' AS dataset, timezone(coalesce(zone, 'UTC'), bar_date::TIMESTAMP) AS ts,
           is_filled
    FROM stored_days LEFT JOIN symbol_zones USING (symbol)
    UNION ALL
    SELECT symbol, 'minute_history', ts,
           len([v FOR v IN [open, high, low, close, adj_close, volume, dividends] IF NOT isnan(v)]) > 0
    FROM minute_bars
)
SELECT symbol, dataset, count(is_filled) > 0 AS record, min(ts) FILTER (is_filled) AS first_day,
       max(ts) FILTER (is_filled) AS last_day, count(is_filled) AS row_count
FROM sync_state LEFT JOIN bars USING (symbol, dataset)
WHERE dataset IN ('history', 'minute_history')
GROUP BY symbol, dataset
