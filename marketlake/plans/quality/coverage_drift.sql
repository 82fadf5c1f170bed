WITH claimed AS (
    SELECT symbol, dataset, record, timezone(coalesce(zone, 'UTC'), last_day)::DATE AS state_last
    FROM sync_state LEFT JOIN symbol_zones USING (symbol) WHERE dataset = 'history'
), held AS (
    SELECT symbol, max(bar_date) FILTER (is_filled) AS stored_last FROM stored_days GROUP BY symbol
)
SELECT symbol,
       CASE WHEN stored_last IS NOT NULL AND dataset IS NULL THEN 'NO STATE'
            WHEN record AND stored_last IS NULL THEN 'NO BARS'
            WHEN stored_last IS NOT NULL AND (record IS NOT TRUE OR state_last IS NULL)
                THEN 'NOT RECORDED'
            WHEN state_last < stored_last THEN 'STATE BEHIND'
            WHEN state_last > stored_last THEN 'STATE AHEAD' END AS problem,
       state_last, stored_last
FROM claimed FULL JOIN held USING (symbol)
WHERE problem IS NOT NULL
