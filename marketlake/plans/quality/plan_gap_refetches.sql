-- At the default run time, with three requests for a symbol.
WITH served AS (
    SELECT symbol, moment, is_present, count(*) FILTER (is_present) OVER (PARTITION BY symbol ORDER BY moment) AS held
    FROM session_grid
    WHERE moment >= TIMESTAMPTZ '2024-03-08 00:00:00+00' AND moment < TIMESTAMPTZ '2024-03-16 00:00:00+00'
), lacking AS (
    SELECT *, held - lag(held) OVER (PARTITION BY symbol ORDER BY moment) AS spared FROM served WHERE NOT is_present
), cuts AS (
    SELECT *, spared > 0 AND row_number() OVER (PARTITION BY symbol ORDER BY spared DESC NULLS LAST, moment) < 3 AS opens
    FROM lacking
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY moment) + 1 AS request_no FROM cuts
)
SELECT symbol, request_no, min(moment) AS range_start, max(moment) + INTERVAL 1 MINUTE AS range_end,
       count(*) AS missing_minutes, max(held) - min(held) AS refetched_minutes
FROM numbered
GROUP BY symbol, request_no
