WITH priced AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS previous
    FROM stored_days WHERE isfinite(close) AND close > 0
), rebuilt AS (
    SELECT symbol, bar_date, coalesce(adj_close, close) AS stored_adj_close,
           close * coalesce(
               product(if(dividends > 0 AND dividends < previous, 1 - dividends / previous, 1))
                   OVER later, 1) AS rebuilt_adj_close
    FROM priced
    WINDOW later AS (
        PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT *, abs(stored_adj_close - rebuilt_adj_close) > 0.001 * rebuilt_adj_close AS stale FROM rebuilt
