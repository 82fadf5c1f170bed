SELECT * FROM minute_starts
