SELECT field, value_type, count(DISTINCT id) AS articles, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM article_leaves GROUP BY ALL
