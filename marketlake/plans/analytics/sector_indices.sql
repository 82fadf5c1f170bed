WITH issued AS (
    SELECT symbol, sector, currency, currency || '=X' AS ticker,
           try_cast(document ->> 'sharesOutstanding' AS DOUBLE) AS shares
    FROM symbols JOIN (SELECT symbol, document FROM profile_documents WHERE is_newest) USING (symbol)
    WHERE json_type(document, '$.sharesOutstanding') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND isfinite(shares) AND shares > 0 AND sector <> ''
), valued AS (
    SELECT sector, bar_date, close_usd * shares AS value,
           lag(value) OVER (PARTITION BY symbol ORDER BY bar_date) AS previous
    FROM (
        SELECT symbol, sector, d.bar_date, shares, d.close / if(currency = 'USD', 1, r.close) AS close_usd
        FROM (SELECT * FROM stored_days JOIN issued USING (symbol)) d
        ASOF LEFT JOIN (SELECT * FROM first_ticker_bars WHERE isfinite(close) AND close > 0) r
            ON d.ticker = r.ticker AND d.bar_date >= r.bar_date
    )
    WHERE isfinite(close_usd) AND close_usd > 0
)
SELECT *, 100 * product(daily_factor) OVER (PARTITION BY sector ORDER BY bar_date) AS index_level
FROM (
    SELECT sector, bar_date, count(*) AS members, sum(value) AS market_value, sum(value) / sum(previous) AS daily_factor
    FROM valued WHERE previous IS NOT NULL GROUP BY ALL
)
