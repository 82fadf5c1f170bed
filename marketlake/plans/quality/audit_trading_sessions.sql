SELECT symbol, session_date, exchange, session_open, session_close,
       count(*) FILTER (is_present) AS present_minutes, count(*) FILTER (NOT is_present) AS missing_minutes,
       date_diff('minute', session_open, min(moment) FILTER (is_present)) AS late_minutes,
       date_diff('minute', max(moment) FILTER (is_present), session_close) AS early_minutes,
       CASE WHEN present_minutes = 0 THEN 'LOST DAY' WHEN late_minutes > 0 THEN 'LATE OPEN'
            WHEN early_minutes > 0 THEN 'EARLY END' WHEN missing_minutes > 0 THEN 'GAPS' ELSE 'COMPLETE' END AS status
FROM session_grid
GROUP BY symbol, session_date, exchange, session_open, session_close
