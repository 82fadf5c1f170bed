WITH watched AS (
    SELECT symbol, min(bar_date) FILTER (adj_close IS NULL) AS resume_date, count(bar_date) AS held
    FROM listed_symbols LEFT JOIN stored_days USING (symbol)
    WHERE list = 'watch' GROUP BY symbol
), fetched AS (
    SELECT DISTINCT symbol, bar_date, is_filled IS NOT NULL AS is_stored
    FROM landed_bars JOIN watched USING (symbol) LEFT JOIN stored_days USING (symbol, bar_date)
    WHERE dataset = 'history' AND NOT is_last AND bar_date >= coalesce(resume_date, bar_date)
)
SELECT symbol, resume_date, count(*) FILTER (is_stored) AS bars_replaced,
       count(*) FILTER (NOT is_stored) AS bars_added, held + bars_added AS bars_total
FROM watched LEFT JOIN fetched USING (symbol)
GROUP BY symbol, resume_date, held
