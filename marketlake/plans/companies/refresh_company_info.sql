SELECT symbol, year(fetched_at)::INT AS year, month(fetched_at)::INT AS month,
       max(batch_id) AS batch_id, arg_max(payload, batch_id) AS payload
FROM profile_documents GROUP BY ALL
