-- The distinct landed bars with parsed times and numbers. `is_last` marks the end of each fetch.
SELECT batch_id, seq, symbol, dataset, fetched_at, bar_time, source_columns, copies, ts,
       CASE WHEN ts IS NOT NULL THEN try_cast(left(bar_time, 10) AS DATE) END AS bar_date,
       seq = max(seq) OVER (PARTITION BY dataset, symbol, batch_id) AS is_last,
       coalesce(try_cast(regexp_extract(bar_time, '^\d{4}-\d\d-\d\d') AS DATE) >= fetched_at::DATE,
                false) AS is_today,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
       CASE WHEN isfinite(adjusted) THEN adjusted END AS adj_close, volume,
       try_cast(regexp_replace(dividends, '[^0-9.]', '', 'g') AS DOUBLE) AS dividends
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(
                    bar_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-][01]\d:[0-5]\d')
                THEN try_cast(bar_time AS TIMESTAMPTZ) END AS ts,
           CASE WHEN regexp_full_match(adj_close, '\s*[-+0-9.eE]+\s*')
                THEN try_cast(adj_close AS DOUBLE) END AS adjusted
    FROM (SELECT *, count(*) AS copies FROM bar_feed GROUP BY ALL)
)
