WITH requested AS (
    SELECT batch_id, symbol, count(DISTINCT attempt) AS tries, min(requested_at) AS first_requested_at
    FROM fetch_log WHERE dataset IN ('history', 'minute_history', 'currency') GROUP BY ALL
), landed AS (
    SELECT batch_id, symbol, count(DISTINCT seq) AS bars, max(fetched_at) AS landed_at
    FROM bar_feed WHERE dataset IN ('history', 'minute_history', 'currency') GROUP BY ALL
)
SELECT batch_id, symbol, coalesce(tries, 0) AS attempts, coalesce(bars, 0) AS rows_landed,
       first_requested_at, landed_at,
       CASE WHEN bars IS NULL THEN 'empty' WHEN tries IS NULL THEN 'unrequested' ELSE 'delivered' END
           AS status
FROM requested FULL JOIN landed USING (batch_id, symbol)
