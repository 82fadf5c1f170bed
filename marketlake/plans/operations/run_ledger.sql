SELECT * FROM logged_runs
