WITH moves AS (
    SELECT industry, symbol, bar_date, daily_return FROM usable_bars JOIN symbols USING (symbol)
    WHERE industry <> '' AND daily_return IS NOT NULL
), pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS shared_days,
           corr(a.daily_return, b.daily_return) AS correlation
    FROM moves a JOIN moves b USING (industry, bar_date)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL
    HAVING shared_days >= 60 AND min(a.daily_return) < max(a.daily_return)
       AND min(b.daily_return) < max(b.daily_return)
)
SELECT symbol, peer,
       (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer))::INT
           AS peer_rank,
       shared_days, correlation
FROM pairs
QUALIFY peer_rank <= 5
