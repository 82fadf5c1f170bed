-- Each run's latest end event.
SELECT task_id, status, message, event_time AS end_time FROM task_events
WHERE event_type = 'end'
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY event_time DESC) = 1
