WITH delays AS (
    SELECT dataset, next_update, greatest(floor(epoch(next_update - as_of) / 86400), 0)::INT AS delay_days
    FROM timed_state WHERE NOT delisted AND next_update IS NOT NULL
)
SELECT DISTINCT dataset, delay_days, count(*) OVER (PARTITION BY dataset, delay_days) AS symbol_count,
       (min(next_update) OVER whole)::DATE AS earliest_due,
       (max(next_update) OVER whole)::DATE AS latest_due,
       round(10 * sum(delay_days) OVER whole / count(*) OVER whole) / 10 AS mean_delay,
       count(*) FILTER (delay_days < 2) OVER whole AS urgent_count
FROM delays
WINDOW whole AS (PARTITION BY dataset)
