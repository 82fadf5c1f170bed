WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY bar_date) - 1) // 5 AS run
    FROM stored_days
), periods AS (
    SELECT *, '5d' AS bar_interval, min(bar_date) OVER (PARTITION BY symbol, run) AS period_start
    FROM numbered
    UNION ALL SELECT *, '1wk', date_trunc('week', bar_date)::DATE FROM numbered
    UNION ALL SELECT *, '1mo', date_trunc('month', bar_date)::DATE FROM numbered
    UNION ALL SELECT *, '3mo', date_trunc('quarter', bar_date)::DATE FROM numbered
)
SELECT symbol, bar_interval, period_start, arg_min(open, bar_date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, bar_date) AS close, sum(volume)::BIGINT AS volume,
       sum(dividends) AS dividends, count(*) AS bar_count
FROM periods GROUP BY ALL
