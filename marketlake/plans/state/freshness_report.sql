SELECT CASE grouping(dataset, exchange) WHEN 0 THEN 'exchange' WHEN 1 THEN 'dataset' ELSE 'all' END
           AS level,
       dataset, exchange, count(*) AS state_rows, count(*) FILTER (record) AS recorded,
       count(*) FILTER (last_update IS NULL) AS never_fetched, count(*) FILTER (is_due) AS due,
       median((epoch_us(as_of) - epoch_us(last_update)) / 86400e6) AS median_age_days
FROM timed_state t LEFT JOIN symbols USING (symbol)
WHERE t.delisted IS NOT TRUE
GROUP BY ROLLUP (dataset, exchange)
