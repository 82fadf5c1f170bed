"""Analytics jobs on the daily history: returns, peer comparisons, forecasts and user-defined calculations."""

from marketlake.plans.analytics.learning import (
    classify_sectors,
    cluster_symbols,
    forecast_daily_range,
    predict_next_move,
)
from marketlake.plans.analytics.prices import (
    aligned_price_panel,
    all_time_extremes,
    apply_per_symbol,
    backtest_momentum,
    rolling_return_stats,
    sector_leaders,
    symbol_correlations,
)
from marketlake.plans.analytics.research import daily_factor_table, sector_indices

__all__ = [
    "aligned_price_panel",
    "all_time_extremes",
    "apply_per_symbol",
    "backtest_momentum",
    "classify_sectors",
    "cluster_symbols",
    "daily_factor_table",
    "forecast_daily_range",
    "predict_next_move",
    "rolling_return_stats",
    "sector_indices",
    "sector_leaders",
    "symbol_correlations",
]
