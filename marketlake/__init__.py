"""Market-data jobs on Spark: clean vendor feeds, merge them into tables, audit and serve them."""

__version__ = "0.1.0"
