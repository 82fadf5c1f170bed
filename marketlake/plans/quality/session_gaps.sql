WITH minutes AS (
    SELECT DISTINCT symbol, date_trunc('minute', ts) AS minute,
           timezone(coalesce(zone, 'UTC'), ts)::DATE AS session_date
    FROM minute_bars LEFT JOIN symbol_zones USING (symbol) WHERE ts IS NOT NULL
)
SELECT symbol, session_date, minute + INTERVAL 1 MINUTE AS gap_start,
       next_minute - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', minute, next_minute) - 1 AS missing_minutes
FROM (
    SELECT *, lead(minute) OVER (PARTITION BY symbol, session_date ORDER BY minute) AS next_minute
    FROM minutes
)
WHERE missing_minutes > 0
