"""DataFrame-to-DataFrame transformations that do not read tables or depend on the current time.

Feeds can be heavily skewed towards one symbol, fetch, dataset or article. Window functions are therefore
only partitioned by keys whose size is bounded by the calendar: at most a few rows per day, or one row per
minute of a single day. All other groups are reduced by partial aggregation or split into slices by `ordered`.
"""
