SELECT * FROM rated_months
