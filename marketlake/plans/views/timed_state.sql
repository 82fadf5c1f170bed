-- The state rows with the default run time, their cadence, and whether they are due.
SELECT *, TIMESTAMPTZ '2024-03-16 00:00:00+00' AS as_of,
       coalesce((last_update < next_update AND next_update <= as_of)
                OR (next_update IS NOT NULL AND last_update IS NULL), false) AS is_due,
       CASE WHEN dataset = 'news' THEN INTERVAL 1 DAY
            WHEN dataset = 'minute_history' THEN INTERVAL 6 DAYS
            WHEN dataset = 'info' THEN INTERVAL 1 MONTH
            WHEN dataset IN ('history', 'recommendations', 'balance_sheet', 'cash_flow', 'income_stmt')
                THEN INTERVAL 2 MONTHS END AS cadence
FROM sync_state
