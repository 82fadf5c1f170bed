SELECT symbol, statement, period_end, item, value, batch_id
FROM valid_cells
WHERE frequency = 'quarterly' AND statement IN ('balance_sheet', 'cash_flow', 'income_stmt')
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY symbol, statement, period_end)
