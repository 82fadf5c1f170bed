SELECT symbol, batch_id, seq, if(dated_rows, row_date, col_date) AS period_end,
       if(dated_rows, col_label, row_label) AS item, value, NOT dated_rows AS transposed
FROM (
    SELECT *, bool_and(row_date IS NOT NULL) OVER sheet AS dated_rows,
           bool_and(col_date IS NOT NULL) OVER sheet AS dated_columns
    FROM dated_cells WHERE statement = 'balance_sheet'
    WINDOW sheet AS (PARTITION BY symbol, batch_id)
)
WHERE dated_rows OR dated_columns
