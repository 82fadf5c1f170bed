-- Every date with a bar on a symbol's exchange, from its own first filled bar to its last, and how the exchange voted.
WITH filled AS (
    SELECT symbol, exchange, bar_date FROM stored_days JOIN symbols USING (symbol)
    WHERE is_filled AND exchange IS NOT NULL
), spans AS (
    SELECT symbol, exchange, min(bar_date) AS first_date, max(bar_date) AS last_date FROM filled GROUP BY ALL
), grid AS (
    SELECT symbol, exchange, bar_date
    FROM spans JOIN (SELECT DISTINCT exchange, bar_date FROM filled) USING (exchange)
    WHERE bar_date BETWEEN first_date AND last_date
)
SELECT grid.*, filled.symbol IS NOT NULL AS is_present, count(filled.symbol) OVER voters AS traded,
       count(*) OVER voters AS expected, 2 * traded > expected AS is_session
FROM grid LEFT JOIN filled USING (symbol, exchange, bar_date)
WINDOW voters AS (PARTITION BY exchange, bar_date)
