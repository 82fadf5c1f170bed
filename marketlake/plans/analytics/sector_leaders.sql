WITH month_ends AS (
    SELECT symbol, date_trunc('month', bar_date)::DATE AS month, arg_max(price, bar_date) AS price
    FROM usable_bars GROUP BY ALL
), monthly AS (
    SELECT sector, m.month, m.symbol, m.price / p.price - 1 AS monthly_return
    FROM month_ends m
    JOIN month_ends p ON p.symbol = m.symbol AND p.month + INTERVAL 1 MONTH = m.month
    JOIN symbols s ON s.symbol = m.symbol
    WHERE sector <> ''
)
SELECT sector, month,
       (row_number() OVER (peers ORDER BY monthly_return DESC, symbol))::INT AS position,
       symbol, monthly_return, count(*) OVER peers AS sector_symbols,
       median(monthly_return) OVER peers AS sector_median
FROM monthly
WINDOW peers AS (PARTITION BY sector, month)
QUALIFY position <= 10
