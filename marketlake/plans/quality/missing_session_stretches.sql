SELECT symbol, session_date, min(moment) AS gap_start, max(moment) AS gap_end, count(*) AS missing_minutes,
       CASE WHEN gap_start = session_open AND gap_end = session_close THEN 'LOST DAY'
            WHEN gap_start = session_open THEN 'LATE OPEN'
            WHEN gap_end = session_close THEN 'EARLY END' ELSE 'GAPS' END AS kind
FROM (
    SELECT *, count(*) FILTER (is_present) OVER (PARTITION BY symbol, session_date ORDER BY moment) AS bars_so_far
    FROM session_grid
)
WHERE NOT is_present
GROUP BY symbol, session_date, session_open, session_close, bars_so_far
