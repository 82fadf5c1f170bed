SELECT table_name, DATE '2024-03-16' AS snapshot_date, row_count, 'success' AS status
FROM (
    SELECT 'symbols' AS table_name, count(*) AS row_count FROM symbols
    UNION ALL SELECT 'sync_state', count(*) FROM sync_state
    UNION ALL SELECT 'news_feed', count(*) FROM news_feed
    UNION ALL SELECT 'task_events', count(*) FROM task_events
)
