SELECT symbol, exchange, min(bar_date) AS first_lost, max(bar_date) AS last_lost, count(*) AS lost_days
FROM (
    SELECT *, count(*) FILTER (is_present) OVER (PARTITION BY symbol ORDER BY bar_date) AS bars_so_far FROM voted_days
)
WHERE is_session AND NOT is_present
GROUP BY symbol, exchange, bars_so_far
