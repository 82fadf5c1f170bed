-- The stretches missing from each symbol's grid of whole minutes since its first bar.
WITH offsets AS (
    SELECT symbol, min(ts) OVER series AS first_ts,
           epoch_us(ts) - epoch_us(min(ts) OVER series) AS micros,
           (epoch_us(max(ts) OVER series) - epoch_us(min(ts) OVER series)) // 60000000 AS last_slot
    FROM (SELECT DISTINCT symbol, ts FROM minute_bars WHERE ts IS NOT NULL)
    WINDOW series AS (PARTITION BY symbol)
), filled AS (
    SELECT symbol, first_ts, micros // 60000000 AS slot,
           coalesce(lead(micros // 60000000) OVER (PARTITION BY symbol ORDER BY micros), last_slot + 1)
               AS next_slot
    FROM offsets WHERE micros % 60000000 = 0
)
SELECT symbol, first_ts + to_minutes(slot + 1) AS gap_start,
       first_ts + to_minutes(next_slot - 1) AS gap_end, next_slot - slot - 1 AS missing_minutes
FROM filled WHERE next_slot > slot + 1
