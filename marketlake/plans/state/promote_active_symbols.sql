SELECT t.symbol, t.dataset, m.minute_rows,
       coalesce((NOT t.delisted AND m.minute_rows > 10000) OR t.next_update IS NULL, false) AS promoted,
       if(promoted, as_of, t.next_update) AS next_update
FROM timed_state t LEFT JOIN sync_state m ON m.symbol = t.symbol AND m.dataset = 'minute_history'
WHERE t.dataset IN ('news', 'minute_history')
