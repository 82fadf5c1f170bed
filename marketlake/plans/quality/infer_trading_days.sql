SELECT DISTINCT exchange, bar_date, traded, expected, is_session FROM voted_days
