SELECT symbol, start_date, start_date IS NULL AS full_reload, count(bar_date) AS stored_bars,
       count(bar_date) FILTER (start_date IS NULL OR bar_date >= start_date) AS bars_refetched
FROM (
    SELECT symbol, bar_date,
           min(bar_date) FILTER (adj_close IS NULL) OVER (PARTITION BY symbol) AS start_date
    FROM symbols LEFT JOIN stored_days USING (symbol)
)
GROUP BY symbol, start_date
