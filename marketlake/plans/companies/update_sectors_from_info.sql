SELECT s.symbol, d.symbol IS NOT NULL AS matched, s.sector AS old_sector,
       if(d.symbol IS NULL, s.sector, d.sector) AS sector,
       d.symbol IS NOT NULL AND d.sector IS DISTINCT FROM s.sector AS changed
FROM symbols s LEFT JOIN profile_documents d ON d.symbol = s.symbol AND is_newest
