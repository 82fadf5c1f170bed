SELECT * FROM grid_gaps
