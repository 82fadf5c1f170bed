WITH prices AS (
    SELECT symbol, bar_date, price, bar_date::TIMESTAMPTZ AS midnight,
           price / lag(price, 20) OVER days - 1 AS momentum, lead(price, 5) OVER days / price - 1 AS forward_return
    FROM usable_bars
    WINDOW days AS (PARTITION BY symbol ORDER BY bar_date)
), caps AS (
    SELECT symbol, batch_id, fetched_at,
           if(json_type(document, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(document ->> 'marketCap' AS DOUBLE), NULL) AS cap
    FROM profile_documents
), shares AS (
    SELECT symbol, batch_id, seq, fetched_at, strong_buy::BIGINT + buy + hold + sell + strong_sell AS total,
           if(total > 0, (strong_buy::BIGINT + buy) / total, NULL) AS share,
           date_trunc('month', fetched_at::DATE)
               + to_months(try_cast(regexp_extract(replace(period, 'm', ''), '^ *[+-]?\d{1,4} *$') AS INT)) AS month
    FROM rating_feed
), sightings AS (
    SELECT symbol, min(fetched_at)::DATE AS seen_on FROM article_rows GROUP BY symbol, id
)
SELECT symbol, bar_date, price, momentum,
       (SELECT first(value ORDER BY coalesce(row_date, col_date) DESC, batch_id DESC, seq DESC) FROM dated_cells c
        WHERE c.symbol = p.symbol AND fetched_at < midnight AND statement = 'income_stmt' AND frequency = 'quarterly'
          AND value IS NOT NULL AND 'Net Income' IN (row_label, col_label)
          AND coalesce(row_date, col_date) IS NOT NULL) AS net_income,
       (SELECT first(if(isfinite(cap), cap, NULL) ORDER BY batch_id DESC) FROM caps c
        WHERE c.symbol = p.symbol AND fetched_at < midnight) AS market_cap,
       (SELECT first(share ORDER BY month DESC, batch_id DESC, seq DESC) FROM shares s
        WHERE s.symbol = p.symbol AND fetched_at < midnight AND month IS NOT NULL) AS buy_share,
       (SELECT count(*) FROM sightings s
        WHERE s.symbol = p.symbol AND seen_on BETWEEN bar_date - 7 AND bar_date - 1) AS new_articles,
       forward_return
FROM prices p
