WITH series AS (
    SELECT symbol, count(bar_date) AS bars, min(close) AS lowest,
           list(close ORDER BY bar_date) FILTER (close IS NOT NULL) AS closes
    FROM sync_state LEFT JOIN stored_days USING (symbol)
    WHERE dataset = 'history' AND record GROUP BY symbol
)
SELECT symbol, CASE WHEN lowest IS NULL THEN 'empty' WHEN lowest < 0 THEN 'failed' ELSE 'ok' END AS status,
       bars,
       CASE WHEN lowest >= 0 THEN list_reduce(closes, lambda level, c: 0.9 * level + 0.1 * c) END
           AS smoothed_close,
       CASE WHEN lowest < 0 THEN 'ValueError: negative close ' || lowest END AS error
FROM series
