WITH reports AS (
    SELECT *, coalesce(row_date, col_date) AS period_end FROM dated_cells
    WHERE statement = 'income_stmt' AND frequency = 'quarterly' AND value IS NOT NULL
      AND 'Net Income' IN (row_label, col_label) AND period_end IS NOT NULL
)
SELECT d.symbol, bar_date, period_end, value AS net_income, fetched_at AS known_at
FROM daily_bars d LEFT JOIN reports r ON r.symbol = d.symbol AND fetched_at < bar_date::TIMESTAMPTZ
QUALIFY row_number() OVER (
    PARTITION BY d.symbol, bar_date ORDER BY period_end DESC, batch_id DESC, seq DESC) = 1
