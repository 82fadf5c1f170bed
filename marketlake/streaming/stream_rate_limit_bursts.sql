WITH marked AS (
    SELECT dataset, symbol, requested_at,
           if(requested_at <= lag(requested_at) OVER by_time + INTERVAL 60 SECONDS, NULL, requested_at)
               AS opens
    FROM (SELECT DISTINCT * FROM fetch_log WHERE outcome = 'rate_limited')
    WINDOW by_time AS (PARTITION BY dataset ORDER BY requested_at)
)
SELECT dataset, burst_start, max(requested_at) AS burst_end, count(*) AS attempts,
       count(DISTINCT symbol) AS symbol_count
FROM (SELECT *, max(opens) OVER (PARTITION BY dataset ORDER BY requested_at) AS burst_start FROM marked)
GROUP BY dataset, burst_start
