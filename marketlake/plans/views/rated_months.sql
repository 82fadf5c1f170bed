-- The newest analyst counts for each symbol and calendar month.
SELECT symbol, (date_trunc('month', fetched_at::DATE) + to_months(months))::DATE AS month,
       strong_buy, buy, hold, sell, strong_sell, batch_id
FROM (
    SELECT *, try_cast(regexp_extract(replace(period, 'm', ''), '^ *[+-]?\d{1,4} *$') AS INT) AS months
    FROM rating_feed
)
WHERE months IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY batch_id DESC, seq DESC) = 1
