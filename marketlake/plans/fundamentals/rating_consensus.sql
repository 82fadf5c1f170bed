WITH tallies AS (
    SELECT symbol, month,
           [greatest(n, 0)::HUGEINT FOR n IN [strong_buy, buy, hold, sell, strong_sell]] AS c,
           list_sum(c) AS analysts, c[1] + 2 * c[2] + 3 * c[3] + 4 * c[4] + 5 * c[5] AS points,
           points / nullif(analysts, 0) AS score
    FROM rated_months
)
SELECT t.symbol, t.month, t.analysts::BIGINT AS analysts, t.score, p.score AS previous_score,
       CASE WHEN t.score IS NULL OR p.score IS NULL THEN NULL
            WHEN t.points * p.analysts < p.points * t.analysts THEN 'upgrade'
            WHEN t.points * p.analysts > p.points * t.analysts THEN 'downgrade'
            ELSE 'unchanged' END AS move
FROM tallies t LEFT JOIN tallies p ON p.symbol = t.symbol AND p.month + INTERVAL 1 MONTH = t.month
