SELECT symbol, dataset, batch_id, attempt + 1 AS next_attempt, outcome AS last_outcome
FROM latest_attempts LEFT JOIN sync_state USING (symbol, dataset)
WHERE attempt < 3 AND (dataset = 'history' OR delisted IS NOT TRUE)
  AND batch_id NOT IN (
      SELECT batch_id FROM bar_feed UNION SELECT batch_id FROM statement_feed
      UNION SELECT batch_id FROM rating_feed UNION SELECT batch_id FROM info_feed
      UNION SELECT batch_id FROM news_feed)
