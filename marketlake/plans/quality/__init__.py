"""Data quality checks on stored and landed bars."""

from marketlake.plans.quality.calendar import (
    audit_trading_sessions,
    infer_trading_days,
    lost_trading_days,
    missing_session_stretches,
    plan_gap_refetches,
)
from marketlake.plans.quality.feed import (
    approx_feed_redundancy,
    approx_heavy_symbols,
    validate_bar_feed,
    vendor_revisions,
)
from marketlake.plans.quality.history import coverage_drift, daily_history_profile
from marketlake.plans.quality.minutes import (
    approx_volume_quantiles,
    audit_minute_bars,
    minute_grid_gaps,
    missing_minutes,
    reconcile_minute_to_daily,
    session_gaps,
)

__all__ = [
    "approx_feed_redundancy",
    "approx_heavy_symbols",
    "approx_volume_quantiles",
    "audit_minute_bars",
    "audit_trading_sessions",
    "coverage_drift",
    "daily_history_profile",
    "infer_trading_days",
    "lost_trading_days",
    "minute_grid_gaps",
    "missing_minutes",
    "missing_session_stretches",
    "plan_gap_refetches",
    "reconcile_minute_to_daily",
    "session_gaps",
    "validate_bar_feed",
    "vendor_revisions",
]
