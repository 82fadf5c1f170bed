SELECT path, split_part(path, '/', 1) AS dataset, DATE '2024-03-16' AS backup_date, modified_at,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM store_files
WHERE path LIKE '%/%'
  AND dataset IN ('history', 'minute_history', 'balance_sheet', 'cash_flow', 'income_stmt', 'info',
                  'currency', 'recommendations', 'news')
  AND modified_at > (
      SELECT coalesce(max(event_time), '-infinity')
      FROM task_events JOIN latest_ends e USING (task_id)
      WHERE event_type = 'start' AND task_name = 'backup_stock' AND e.status = 'success')
