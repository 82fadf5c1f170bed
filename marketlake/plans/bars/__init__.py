"""Jobs that refresh, repair, resample and request daily and minute price bars."""

from marketlake.plans.bars.refresh import (
    backfill_watched_symbols,
    refresh_daily_bars,
    refresh_minute_bars,
)
from marketlake.plans.bars.repair import (
    dedupe_bars_by_value,
    rebuild_adjusted_close,
    repair_zero_close,
)
from marketlake.plans.bars.requests import (
    answer_minute_requests,
    match_requests_to_bars,
    plan_daily_fetches,
    plan_minute_fetches,
)
from marketlake.plans.bars.resample import resample_daily_bars, resample_minute_bars

__all__ = [
    "answer_minute_requests",
    "backfill_watched_symbols",
    "dedupe_bars_by_value",
    "match_requests_to_bars",
    "plan_daily_fetches",
    "plan_minute_fetches",
    "rebuild_adjusted_close",
    "refresh_daily_bars",
    "refresh_minute_bars",
    "repair_zero_close",
    "resample_daily_bars",
    "resample_minute_bars",
]
