SELECT backup_no, dataset, symbol, count(*) AS row_count, sum(amount) FILTER (isfinite(amount)) AS value_sum
FROM (
    SELECT 1 AS backup_no, 'history' AS dataset, symbol, close AS amount FROM stored_days
    UNION ALL SELECT 1, 'minute_history', symbol, close FROM stored_minutes
    UNION ALL SELECT 2, 'history', symbol, close FROM refresh_daily_bars
    UNION ALL SELECT 2, 'minute_history', symbol, close FROM refresh_minute_bars
    UNION ALL SELECT 2, 'currency', currency, close FROM refresh_fx
    UNION ALL SELECT 2, statement, symbol, value FROM refresh_statements
    UNION ALL SELECT 2, 'recommendations', symbol, buy FROM refresh_recommendations
    UNION ALL SELECT 2, 'info', symbol, NULL FROM refresh_company_info
    UNION ALL SELECT 2, 'news', symbol, NULL FROM (SELECT DISTINCT symbol, id FROM article_rows)
)
GROUP BY ALL
