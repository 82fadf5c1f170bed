-- Each started run with the outcome of its latest end.
SELECT task_id, task_name, log_id, if(end_time IS NULL, 'running', e.status) AS status,
       event_time AS started_at, end_time, e.message
FROM task_events LEFT JOIN latest_ends e USING (task_id)
WHERE event_type = 'start'
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY event_time) = 1
