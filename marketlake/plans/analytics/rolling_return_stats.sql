SELECT symbol, bar_date, price, daily_return,
       CASE WHEN count(*) OVER frame = 20 THEN avg(price) OVER frame END AS mean_price_20,
       CASE WHEN count(*) OVER frame = 20 THEN avg(volume) OVER frame END AS mean_volume_20,
       CASE WHEN count(daily_return) OVER frame = 20 THEN stddev_samp(daily_return) OVER frame END
           AS volatility_20
FROM usable_bars
WINDOW frame AS (PARTITION BY symbol ORDER BY bar_date ROWS 19 PRECEDING)
