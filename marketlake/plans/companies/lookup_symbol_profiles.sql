SELECT l.symbol, s.symbol IS NOT NULL AS found, name, sector, industry, country, exchange, asset_type,
       delisted
FROM listed_symbols l LEFT JOIN symbols s ON s.symbol = l.symbol
WHERE list = 'watch'
