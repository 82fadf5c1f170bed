SELECT dataset, symbol, (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS dataset_rows,
       count(*) AS estimated_rows
FROM bar_feed GROUP BY dataset, symbol
QUALIFY estimated_rows * 500 >= dataset_rows
