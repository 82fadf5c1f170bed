WITH prices AS (
    SELECT symbol, date_trunc('month', bar_date)::DATE AS month, arg_max(price, bar_date) AS price
    FROM usable_bars GROUP BY ALL
), held AS (
    SELECT formed.symbol, (formed.month + INTERVAL 1 MONTH)::DATE AS month,
           coalesce(later.price / formed.price - 1, 0) AS gain,
           (5 * (row_number() OVER (peers ORDER BY formed.price / earlier.price, formed.symbol) - 1)
               // count(*) OVER peers + 1)::INT AS portfolio
    FROM prices AS formed
    JOIN prices AS earlier ON earlier.symbol = formed.symbol AND earlier.month = formed.month - INTERVAL 3 MONTHS
    LEFT JOIN prices AS later ON later.symbol = formed.symbol AND later.month = formed.month + INTERVAL 1 MONTH
    WHERE formed.month < (SELECT max(month) FROM prices)
    WINDOW peers AS (PARTITION BY formed.month)
), monthly AS (
    SELECT held.month, held.portfolio, count(*) AS members, count(*) - count(kept.symbol) AS entrants,
           avg(held.gain) AS portfolio_return
    FROM held
    LEFT JOIN held AS kept ON kept.symbol = held.symbol AND kept.portfolio = held.portfolio
                          AND kept.month = held.month - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, product(1 + portfolio_return) OVER (PARTITION BY portfolio ORDER BY month) AS growth FROM monthly
