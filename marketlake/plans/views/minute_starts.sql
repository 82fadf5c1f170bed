-- Where each symbol's next minute-bar request starts, at the default run time.
WITH points AS (
    SELECT symbol, zone, max(ts) FILTER (close IS NULL OR isnan(close)) AS resume_ts
    FROM symbols LEFT JOIN symbol_zones USING (symbol) LEFT JOIN minute_bars USING (symbol)
    GROUP BY ALL
)
SELECT symbol, resume_ts, if(is_served, resume_ts, TIMESTAMPTZ '2024-03-08 00:00:00+00') AS start_ts,
       is_served IS NOT TRUE AS clamped
FROM (SELECT *, timezone(coalesce(zone, 'UTC'), resume_ts) >= DATE '2024-03-09' AS is_served FROM points)
