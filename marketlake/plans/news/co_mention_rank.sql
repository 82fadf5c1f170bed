WITH RECURSIVE links AS (
    SELECT DISTINCT symbol, id FROM article_rows
), shares AS (
    SELECT giver, taker, weight / sum(weight) OVER (PARTITION BY giver) AS share
    FROM (
        SELECT a.symbol AS giver, b.symbol AS taker, count(*) AS weight
        FROM links a JOIN links b USING (id) WHERE a.symbol <> b.symbol GROUP BY ALL
    )
), nodes AS (
    SELECT symbol, count(taker) AS neighbours, count(*) OVER () AS total
    FROM (SELECT DISTINCT symbol FROM links) LEFT JOIN shares ON giver = symbol GROUP BY symbol
), ranks AS (
    SELECT 0 AS step, symbol, neighbours, total, 1 / total AS score FROM nodes
    UNION ALL
    SELECT step + 1, symbol, neighbours, total,
           0.15 / total + 0.85 * (
               coalesce(received, 0) + sum(if(neighbours = 0, score, 0)) OVER () / total)
    FROM ranks LEFT JOIN (
        SELECT taker, sum(score * share) AS received FROM ranks JOIN shares ON giver = symbol
        GROUP BY taker
    ) ON taker = symbol
    WHERE step < 20
)
SELECT symbol, neighbours, score FROM ranks WHERE step = 20
