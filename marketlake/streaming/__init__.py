"""Structured Streaming jobs. Each processes the data that has landed since its last run, then returns.

They are called the same way as the batch jobs; `max_files` limits the number of files per micro-batch.
"""

from marketlake.streaming.bars import (
    stream_five_minute_bars,
    stream_fx_extremes,
    stream_upsert_bars,
)
from marketlake.streaming.news import stream_news_dedupe
from marketlake.streaming.requests import (
    stream_fetch_outcomes,
    stream_rate_limit_bursts,
)

__all__ = [
    "stream_fetch_outcomes",
    "stream_five_minute_bars",
    "stream_fx_extremes",
    "stream_news_dedupe",
    "stream_rate_limit_bursts",
    "stream_upsert_bars",
]
