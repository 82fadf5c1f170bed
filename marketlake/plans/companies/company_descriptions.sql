SELECT symbol, strftime(fetched_at, '%Y-%m') AS info_month,
       CASE WHEN document IS NULL THEN 'no_document'
            WHEN json_exists(document, '$.longBusinessSummary') THEN 'document'
            ELSE 'no_key' END AS source,
       CASE WHEN source = 'no_document' THEN '未找到该股票 ' || symbol || ' 的公司描述。'
            WHEN source = 'no_key' THEN '暂无公司详情介绍。'
            WHEN json_type(document, '$.longBusinessSummary') = 'VARCHAR'
                THEN document ->> 'longBusinessSummary' END AS description
FROM symbols LEFT JOIN (SELECT * FROM profile_documents WHERE is_newest) USING (symbol)
