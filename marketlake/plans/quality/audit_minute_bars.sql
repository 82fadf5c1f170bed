WITH bars AS (
    SELECT *, epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY symbol)) AS micros FROM minute_bars
), audited AS (
    SELECT symbol, count(seq) AS row_count,
           max(micros) // 60000000 + 1 - count(DISTINCT ts) FILTER (micros % 60000000 = 0) AS missing_count,
           CASE WHEN row_count = 0 THEN 'DAMAGED'
                WHEN count(ts) < row_count THEN 'WRONG FORMAT'
                WHEN missing_count > 0 THEN 'MISSING'
                WHEN count(DISTINCT ts) < row_count THEN 'DUPLICATE'
                WHEN bool_or(list_has_all(source_columns,
                        ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']) IS NOT TRUE)
                    THEN 'MISSING COL'
                WHEN bool_or(adj_close < 0) THEN 'INVALID PRICE'
                WHEN bool_or(volume < 0) THEN 'INVALID VOLUME'
                ELSE 'GOOD' END AS status
    FROM sync_state LEFT JOIN bars USING (symbol)
    WHERE dataset = 'minute_history' GROUP BY symbol
)
SELECT symbol, status, row_count, missing_count FROM audited
