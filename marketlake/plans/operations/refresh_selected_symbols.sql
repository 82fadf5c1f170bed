WITH merged AS (
    SELECT * FROM (
        SELECT symbol, bar_date, batch_id, seq,
               coalesce(open, high, low, close, adj_close, volume, dividends) IS NOT NULL AS is_filled
        FROM landed_bars WHERE dataset = 'history' AND NOT is_last AND bar_date IS NOT NULL
        UNION ALL BY NAME
        SELECT symbol, bar_date, is_filled FROM stored_days
    )
    QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_date ORDER BY batch_id DESC NULLS LAST, seq DESC) = 1
), midnights AS (
    SELECT *, timezone(coalesce(zone, 'UTC'), bar_date::TIMESTAMP) AS ts
    FROM merged LEFT JOIN symbol_zones USING (symbol)
)
SELECT symbol, dataset, count(ts) > 0 AS record, min(ts) FILTER (is_filled) AS first_day,
       max(ts) FILTER (is_filled) AS last_day, as_of AS last_update
FROM timed_state LEFT JOIN midnights USING (symbol)
WHERE dataset = 'history' AND NOT delisted
GROUP BY symbol, dataset, as_of
