SELECT currency, count(*) AS bars, max(bar_date) AS last_date,
       max(greatest(open, high, low, close)) AS running_high,
       min(least(open, high, low, close)) AS running_low
FROM first_fx_bars GROUP BY currency
