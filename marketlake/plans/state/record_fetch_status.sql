SELECT symbol, dataset, batch_id IS NOT NULL AS fetched,
       CASE WHEN batch_id IS NULL THEN record
            WHEN dataset = 'news' THEN batch_id IN (SELECT batch_id FROM news_feed)
            ELSE batch_id IN (SELECT batch_id FROM profile_documents) END AS record,
       coalesce(requested_at, last_update) AS last_update
FROM sync_state LEFT JOIN latest_attempts USING (symbol, dataset)
WHERE dataset IN ('info', 'news')
