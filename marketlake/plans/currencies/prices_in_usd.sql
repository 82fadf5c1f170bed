SELECT symbol, d.bar_date, currency, if(currency = 'USD', d.bar_date, r.bar_date) AS rate_date,
       if(currency = 'USD', 1, r.close) AS rate, d.close / rate AS close_usd
FROM (SELECT *, currency || '=X' AS ticker FROM stored_days LEFT JOIN symbols USING (symbol)) d
ASOF LEFT JOIN (SELECT * FROM first_ticker_bars WHERE isfinite(close) AND close > 0) r
    ON d.ticker = r.ticker AND d.bar_date >= r.bar_date
