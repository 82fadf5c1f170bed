SELECT symbol, period_end, max(value) FILTER (item = 'Total Revenue') AS total_revenue,
       max(value) FILTER (item = 'Gross Profit') AS gross_profit,
       max(value) FILTER (item = 'Operating Income') AS operating_income,
       max(value) FILTER (item = 'Net Income') AS net_income,
       max(value) FILTER (item = 'Selling & Admin. Expense') AS selling_admin_expense,
       count(value) AS item_count
FROM (
    SELECT * FROM valid_cells WHERE statement = 'income_stmt' AND frequency = 'quarterly'
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY symbol, period_end)
)
GROUP BY symbol, period_end
