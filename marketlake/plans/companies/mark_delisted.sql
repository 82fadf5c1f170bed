SELECT symbol, last_day, coalesce(NOT s.delisted AND last_day < as_of - INTERVAL 720 HOURS, false)
           AS newly_delisted,
       if(newly_delisted, true, s.delisted) AS delisted
FROM timed_state s WHERE dataset = 'history'
