WITH last_runs AS (
    SELECT task_name, task_id, coalesce(e.status, 'running') AS run_status
    FROM task_events LEFT JOIN latest_ends e USING (task_id)
    WHERE event_type = 'start'
    QUALIFY row_number() OVER (PARTITION BY task_name ORDER BY event_time DESC, task_id DESC) = 1
)
SELECT dataset, symbol, task_id, run_status, count(attempt) AS attempts
FROM timed_state JOIN last_runs ON task_name = 'spider_' || dataset
LEFT JOIN (SELECT DISTINCT * FROM fetch_log) USING (task_id, symbol, dataset)
WHERE is_due AND run_status <> 'success'
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'ok') = 0
