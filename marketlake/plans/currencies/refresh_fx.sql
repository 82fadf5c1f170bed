SELECT *, max(greatest(open, high, low, close)) OVER so_far AS running_high,
       min(least(open, high, low, close)) OVER so_far AS running_low
FROM first_fx_bars
WINDOW so_far AS (PARTITION BY currency ORDER BY bar_date)
QUALIFY count(*) OVER (PARTITION BY currency) > 100
