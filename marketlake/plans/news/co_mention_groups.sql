WITH RECURSIVE links AS (
    SELECT DISTINCT symbol, id FROM article_rows
), ties AS (
    SELECT a.symbol AS one, b.symbol AS other FROM links a JOIN links b USING (id)
    GROUP BY ALL HAVING count(*) >= 2
), reached AS (
    SELECT symbol, symbol AS other FROM links
    UNION
    SELECT symbol, t.other FROM reached r JOIN ties t ON t.one = r.other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
