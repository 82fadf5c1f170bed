SELECT batch_id, symbol, dataset, count(*) AS row_count, sum(copies - 1)::BIGINT AS redelivered_rows,
       count(*) - count(ts) AS bad_times, count(ts) - count(DISTINCT ts) AS duplicate_times,
       count(*) FILTER (adj_close < 0) AS negative_prices,
       count(*) FILTER (volume < 0) AS negative_volumes, count(*) - count(close) AS empty_closes,
       list_sort(list_distinct(flatten(list(lacking)))) AS missing_columns
FROM (
    SELECT *, [name FOR name IN ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']
               IF list_contains(source_columns, name) IS NOT TRUE] AS lacking
    FROM landed_bars
)
GROUP BY batch_id, symbol, dataset
