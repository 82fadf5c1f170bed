WITH trading_days AS (
    SELECT DISTINCT exchange, bar_date FROM daily_bars JOIN symbols USING (symbol)
), spans AS (
    SELECT symbol, exchange, min(bar_date) AS first_day, max(bar_date) AS last_day
    FROM usable_bars JOIN symbols USING (symbol) GROUP BY ALL
), panel AS (
    SELECT symbol, bar_date, exchange FROM spans JOIN trading_days USING (exchange)
    WHERE bar_date BETWEEN first_day AND last_day
)
SELECT p.*, price, u.bar_date AS price_date, u.bar_date < p.bar_date AS filled
FROM panel p ASOF JOIN usable_bars u ON p.symbol = u.symbol AND p.bar_date >= u.bar_date
