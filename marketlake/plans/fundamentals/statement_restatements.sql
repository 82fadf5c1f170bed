SELECT symbol, statement, frequency, period_end, item, batch_id, fetched_at,
       lag(batch_id) OVER versions AS previous_batch_id, lag(value) OVER versions AS old_value,
       value AS new_value
FROM valid_cells WHERE value IS NOT NULL
WINDOW versions AS (PARTITION BY symbol, statement, frequency, period_end, item ORDER BY batch_id)
QUALIFY old_value <> new_value
