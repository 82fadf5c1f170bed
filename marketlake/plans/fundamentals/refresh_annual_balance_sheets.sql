SELECT symbol, period_end, item, value, batch_id
FROM valid_cells
WHERE frequency = 'annual' AND statement = 'balance_sheet'
  AND symbol IN (SELECT symbol FROM sync_state WHERE dataset = 'balance_sheet' AND record)
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY symbol)
