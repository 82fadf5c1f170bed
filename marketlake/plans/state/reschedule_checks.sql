WITH ranked AS (
    SELECT *, row_number() OVER (peers ORDER BY last_check NULLS LAST, symbol) - 1 AS i,
           count(last_check) OVER peers AS n,
           floor(epoch(min(last_check) OVER peers + cadence - as_of) / 86400) AS days_left
    FROM timed_state
    WHERE cadence IS NOT NULL AND NOT delisted AND coalesce(last_check >= next_check, true)
    WINDOW peers AS (PARTITION BY dataset)
)
SELECT symbol, dataset, if(days_left < 0, 0, days_left)::INT AS horizon_days,
       if(last_check IS NULL OR n = 1, 0, floor(i * ((horizon_days + 0.01::DOUBLE) / (n - 1))))::INT
           AS delay_days,
       as_of + to_days(delay_days) AS next_check
FROM ranked
