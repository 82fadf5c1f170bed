"""Price analytics jobs on the daily history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import HISTORY
from marketlake.operators import returns
from marketlake.operators.correlation import find_most_correlated_peers
from marketlake.operators.extremes import compute_drawdowns
from marketlake.operators.joins import restrict_to_worklist
from marketlake.operators.momentum import (
    assign_momentum_portfolios,
    compute_portfolio_performance,
)
from marketlake.operators.per_symbol import (
    Calculation,
    calculate_per_symbol,
    smoothed_close,
)
from marketlake.operators.symbols import select_classified_symbols
from marketlake.plans.run_log import run_logged
from marketlake.plans.steps import select_state_by_rule
from marketlake.sources import tables
from marketlake.sources.lake import Lake


def rolling_return_stats(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, bars: int = 20
) -> DataFrame:
    """Compute daily returns, plus mean price, mean volume and volatility over a rolling window of `bars` bars."""
    history = Lake(spark, data_dir, lake_dir).read(tables.DAILY_BARS)
    return returns.compute_rolling_stats(returns.compute_daily_returns(history), bars)


def all_time_extremes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each symbol's running all-time high and low, along with new highs and drawdowns."""
    return compute_drawdowns(Lake(spark, data_dir, lake_dir).read(tables.DAILY_BARS))


def aligned_price_panel(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Align each symbol's prices to its exchange's trading days, forward-filling missing days."""
    lake = Lake(spark, data_dir, lake_dir)
    return returns.align_to_trading_days(
        lake.read(tables.DAILY_BARS), lake.read(tables.SYMBOLS)
    )


def backtest_momentum(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    lookback_months: int = 3,
    portfolios: int = 5,
) -> DataFrame:
    """Backtest monthly rebalanced momentum portfolios across all symbols, including delisted ones."""
    history = Lake(spark, data_dir, lake_dir).read(tables.DAILY_BARS)
    return compute_portfolio_performance(
        assign_momentum_portfolios(history, lookback_months, portfolios)
    )


def sector_leaders(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    leaders: int = 10,
) -> DataFrame:
    """Rank the top monthly returns in each sector and include the sector median."""
    lake = Lake(spark, data_dir, lake_dir)
    sectors = select_classified_symbols(lake.read(tables.SYMBOLS), "sector")
    monthly_returns = returns.compute_monthly_returns(lake.read(tables.DAILY_BARS))
    return returns.rank_sector_leaders(monthly_returns.join(sectors, "symbol"), leaders)


def symbol_correlations(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    peers: int = 5,
    min_days: int = 60,
) -> DataFrame:
    """Find each symbol's most correlated peers within its industry, based on daily returns."""
    lake = Lake(spark, data_dir, lake_dir)
    industries = select_classified_symbols(lake.read(tables.SYMBOLS), "industry")
    history = restrict_to_worklist(lake.read(tables.DAILY_BARS), industries)
    return find_most_correlated_peers(
        returns.compute_daily_returns(history), industries, peers, min_days
    )


def apply_per_symbol(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    calculation: Calculation = smoothed_close,
    result_name: str = "smoothed_close",
    result_type: str = "double",
    rule: str | Column = "exist",
) -> DataFrame:
    """Apply a user-defined calculation to the daily bars of each symbol selected by `rule`.

    `calculation` takes one symbol's bars as a pandas DataFrame and returns a value of `result_type`.
    If it raises, that symbol is marked `failed`; the run is still logged as a success.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    selected = select_state_by_rule(lake, rule, as_of).where(
        F.col("dataset") == HISTORY
    )
    results = calculate_per_symbol(
        selected, lake.read(tables.DAILY_BARS), calculation, result_name, result_type
    )
    run_logged(
        lake,
        as_of,
        {f"script_{result_name}": lambda: lake.replace(tables.SYMBOL_RESULTS, results)},
    )
    return lake.read(tables.SYMBOL_RESULTS)
