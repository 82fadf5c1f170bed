-- The latest logged attempt for each symbol and dataset.
SELECT * FROM fetch_log
QUALIFY row_number() OVER (PARTITION BY symbol, dataset ORDER BY batch_id DESC, attempt DESC) = 1
