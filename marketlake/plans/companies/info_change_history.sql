WITH marked AS (
    SELECT *, [long_name, sector, industry] IS DISTINCT FROM
              lag([long_name, sector, industry]) OVER (PARTITION BY symbol ORDER BY batch_id) AS differs
    FROM profile_documents WHERE coalesce(long_name, sector, industry) IS NOT NULL
), versions AS (
    SELECT symbol, version, long_name, sector, industry, arg_min(fetched_at, batch_id) AS valid_from,
           count(*) AS documents
    FROM (
        SELECT *, (count_if(differs) OVER (PARTITION BY symbol ORDER BY batch_id))::INT AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (documents), lead(valid_from) OVER (PARTITION BY symbol ORDER BY version) AS valid_to,
       documents
FROM versions
