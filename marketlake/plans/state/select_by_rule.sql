WITH joined AS (
    SELECT t.*, name, country FROM timed_state t LEFT JOIN symbols USING (symbol)
)
SELECT 'malaysia AND exist AND NOT delisted' AS rule, symbol, dataset, name FROM joined
WHERE country = 'Malaysia' AND record AND NOT delisted
UNION ALL
SELECT 'ready for check AND NOT today', symbol, dataset, name FROM joined
WHERE (last_check < next_check OR (next_check IS NOT NULL AND last_check IS NULL))
  AND NOT next_update <= as_of
UNION ALL
SELECT 'delisted AND ready for update', symbol, dataset, name FROM joined
WHERE delisted AND (last_update < next_update OR (next_update IS NOT NULL AND last_update IS NULL))
