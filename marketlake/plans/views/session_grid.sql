-- Every minute of every session that a listed symbol is expected in, and whether it has a bar then.
WITH zones AS (
    SELECT exchange, first(zone ORDER BY votes DESC, zone) AS zone
    FROM (SELECT exchange, zone, count(*) AS votes FROM symbols JOIN symbol_zones USING (symbol) GROUP BY ALL)
    GROUP BY ALL
), traded AS (
    SELECT DISTINCT symbol, exchange, date_trunc('minute', ts) AS moment,
           timezone(coalesce(zone, 'UTC'), moment)::DATE AS session_date
    FROM refresh_minute_bars JOIN symbols USING (symbol) LEFT JOIN zones USING (exchange)
    WHERE exchange IS NOT NULL
), calendar AS (
    SELECT exchange, session_date, min(moment) AS session_open, max(moment) AS session_close FROM traded GROUP BY ALL
), spans AS (
    SELECT symbol, exchange, min(session_date) AS first_date, max(session_date) AS last_date FROM traded GROUP BY ALL
), grid AS (
    SELECT symbol, calendar.*, unnest(generate_series(session_open, session_close, INTERVAL 1 MINUTE)) AS moment
    FROM spans JOIN calendar USING (exchange)
    WHERE session_date BETWEEN first_date AND last_date
)
SELECT grid.*, traded.moment IS NOT NULL AS is_present FROM grid LEFT JOIN traded USING (symbol, session_date, moment)
