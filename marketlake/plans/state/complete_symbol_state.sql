WITH needed AS (
    SELECT symbol, unnest(['history', 'minute_history', 'balance_sheet', 'cash_flow', 'income_stmt',
                           'info', 'recommendations', 'news']) AS dataset,
           coalesce((SELECT max(delisted) FROM sync_state WHERE symbol = known.symbol),
                    (SELECT delisted FROM symbols WHERE symbol = known.symbol)) AS delisted
    FROM (SELECT symbol FROM symbols UNION SELECT symbol FROM sync_state) AS known
)
SELECT symbol, dataset, false AS added, delisted, record, last_update, next_update FROM sync_state
UNION ALL
SELECT symbol, dataset, true, delisted, NULL, NULL,
       if(NOT delisted OR dataset = 'news', TIMESTAMPTZ '2024-03-16 00:00:00+00', NULL)
FROM needed ANTI JOIN sync_state USING (symbol, dataset)
