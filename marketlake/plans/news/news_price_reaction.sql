WITH published AS (
    SELECT id, try_cast(regexp_extract(content ->> 'pubDate', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$')
                        AS TIMESTAMPTZ) AS published_at
    FROM article_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, seq) = 1
), links AS (
    SELECT DISTINCT symbol, id, published_at, timezone(coalesce(zone, 'UTC'), published_at)::DATE AS day
    FROM article_rows JOIN published USING (id) LEFT JOIN symbol_zones USING (symbol)
    WHERE published_at IS NOT NULL
)
SELECT l.symbol, id, published_at, b.bar_date AS before_date, a.bar_date AS after_date,
       a.price / b.price - 1 AS reaction
FROM links l
ASOF LEFT JOIN usable_bars b ON l.symbol = b.symbol AND l.day > b.bar_date
ASOF LEFT JOIN usable_bars a ON l.symbol = a.symbol AND l.day < a.bar_date
