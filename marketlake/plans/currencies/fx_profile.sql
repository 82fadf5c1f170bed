SELECT currency, count(bar_date) > 100 AS record, count(bar_date) AS row_count,
       count(*) FILTER (list_count([open, high, low, close]) = 4) AS complete_rows,
       min(bar_date) FILTER (coalesce(open, high, low, close) IS NOT NULL) AS first_day,
       max(bar_date) FILTER (coalesce(open, high, low, close) IS NOT NULL) AS last_day,
       stddev_samp(close) AS close_std
FROM (
    SELECT DISTINCT regexp_replace(symbol, '=X$', '') AS currency
    FROM bar_feed WHERE dataset = 'currency'
)
LEFT JOIN first_fx_bars USING (currency)
GROUP BY currency
