-- Each fetch's last cell for every period and line item.
SELECT symbol, statement, frequency, batch_id, seq, fetched_at, value,
       coalesce(row_date, col_date) AS period_end,
       if(row_date IS NULL, row_label, col_label) AS item
FROM dated_cells
WHERE (row_date IS NULL) <> (col_date IS NULL) AND row_label IS NOT NULL AND col_label IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, statement, frequency, batch_id, period_end, item ORDER BY seq DESC) = 1
