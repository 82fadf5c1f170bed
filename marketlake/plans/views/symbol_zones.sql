-- The symbols whose exchange has a known time zone.
SELECT symbol, exchange_tz AS zone FROM symbols
WHERE exchange_tz IN (SELECT name FROM pg_timezone_names())
