WITH landed AS (
    SELECT symbol, dataset, count(*) AS feed_rows
    FROM (
        SELECT symbol, dataset, batch_id, seq FROM bar_feed
        UNION SELECT symbol, statement, batch_id, seq FROM statement_feed WHERE frequency = 'quarterly'
        UNION SELECT symbol, 'recommendations', batch_id, seq FROM rating_feed
        UNION SELECT symbol, 'info', batch_id, 0 FROM info_feed
        UNION SELECT symbol, 'news', batch_id, seq FROM news_feed
    )
    GROUP BY ALL
), merged AS (
    SELECT symbol, count(*) AS merged_rows
    FROM (
        SELECT symbol, ts FROM stored_minutes
        UNION SELECT symbol, ts FROM landed_bars
        WHERE dataset = 'minute_history' AND NOT (is_last AND is_today) AND ts IS NOT NULL
    )
    GROUP BY ALL
), fetched AS (
    SELECT *, is_due AND cadence IS NOT NULL AS refreshed, if(refreshed, as_of, last_update) AS updated,
           max(if(refreshed, coalesce(merged_rows, 0), minute_rows))
               FILTER (dataset = 'minute_history') OVER (PARTITION BY symbol) AS traded
    FROM timed_state LEFT JOIN merged USING (symbol)
), marked AS (
    SELECT *, dataset = 'news' AND (next_update IS NULL OR (NOT delisted AND traded > 10000)) AS promoted,
           dataset <> 'news' AND cadence IS NOT NULL AND NOT delisted
               AND coalesce(updated >= next_update, true) AS waiting
    FROM fetched
), ranked AS (
    SELECT *, row_number() OVER (peers ORDER BY updated NULLS LAST, symbol) - 1 AS i,
           count(updated) OVER peers AS n,
           greatest(floor(epoch(min(updated) OVER peers + cadence - as_of) / 86400), 0) AS horizon
    FROM marked
    WINDOW peers AS (PARTITION BY dataset, waiting)
)
SELECT symbol, dataset, refreshed, if(refreshed, coalesce(feed_rows, 0), 0) AS rows_landed,
       updated AS last_update,
       CASE WHEN promoted OR (waiting AND updated IS NULL) THEN as_of
            WHEN waiting THEN as_of + to_days(floor(i * ((horizon + 0.01) / greatest(n - 1, 1)))::INT)
            ELSE next_update END AS next_update
FROM ranked LEFT JOIN landed USING (symbol, dataset)
