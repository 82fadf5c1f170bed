SELECT split_part(path, '/', 1) AS dataset, count(*) AS files,
       sum(octet_length(content))::BIGINT AS size_bytes, count(*) AS restorable_files
FROM (FROM store_files UNION ALL FROM series_files ANTI JOIN store_files USING (path))
WHERE path LIKE '%/%'
  AND dataset IN ('history', 'minute_history', 'balance_sheet', 'cash_flow', 'income_stmt', 'info',
                  'currency', 'recommendations', 'news')
GROUP BY dataset
