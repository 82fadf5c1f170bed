WITH monthly AS (
    SELECT *, date_trunc('month', started_at)::DATE AS month FROM logged_runs
), outcomes AS (
    SELECT task_name, month, count(*) AS runs, count(*) FILTER (status = 'failed') AS failed,
           count(*) FILTER (end_time IS NULL) AS unfinished,
           median((epoch_us(end_time) - epoch_us(started_at)) / 1e6) AS median_seconds
    FROM monthly GROUP BY ALL
), vendor_load AS (
    SELECT task_name, month, count(batch_id) AS attempts,
           count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
           count(DISTINCT symbol) FILTER (outcome = 'ok') AS symbols_fetched
    FROM monthly LEFT JOIN (SELECT DISTINCT * FROM fetch_log) USING (task_id) GROUP BY ALL
)
SELECT o.*, attempts, rate_limited, symbols_fetched
FROM outcomes o JOIN vendor_load v ON o.task_name IS NOT DISTINCT FROM v.task_name AND o.month = v.month
