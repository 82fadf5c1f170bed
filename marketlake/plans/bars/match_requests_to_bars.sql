WITH requests AS (
    SELECT * FROM fetch_log
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC) = 1
)
SELECT batch_id, r.symbol, r.dataset, count(ts) AS bars_available, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM requests r
LEFT JOIN (SELECT DISTINCT symbol, dataset, ts FROM landed_bars) b
    ON b.symbol = r.symbol AND b.dataset = r.dataset
    AND ts >= coalesce(range_start, '-infinity') AND ts < coalesce(range_end, 'infinity')
WHERE r.dataset IN ('history', 'minute_history', 'currency')
GROUP BY ALL
