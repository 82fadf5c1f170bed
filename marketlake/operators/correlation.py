"""Find each symbol's most correlated peers without materializing every pair.

Each industry is partitioned into blocks of symbols. A task processes one tile (a pair of blocks),
correlates it with a few matrix products, and emits only each symbol's top-k peers in that tile. The
result is exact, and task memory depends on the block size rather than the industry size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import skew_join
from marketlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS_PER_BLOCK = 256

# Round correlations to this many decimals so that summation order cannot affect tie-breaking.
_DECIMALS = 12

# A variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-3


def _two_pass_correlation(left: np.ndarray, right: np.ndarray) -> float:
    overlap = ~(np.isnan(left) | np.isnan(right))
    left, right = left[overlap], right[overlap]
    return np.corrcoef(left, right)[0, 1] if np.ptp(left) and np.ptp(right) else np.nan


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise shared-day counts and correlations for the rows of `left` and `right`. NaN means missing."""
    left_mask = (~np.isnan(left)).astype(float)
    right_mask = (~np.isnan(right)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    shared_days = left_mask @ right_mask.T
    sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
    sum_sq_x = x**2 @ right_mask.T
    sum_sq_y = left_mask @ (y**2).T
    sq_dev_x = sum_sq_x - sum_x**2 / shared_days
    sq_dev_y = sum_sq_y - sum_y**2 / shared_days
    correlation = (x @ y.T - sum_x * sum_y / shared_days) / np.sqrt(sq_dev_x * sq_dev_y)
    is_eligible = (shared_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_stable = (sq_dev_x > _CANCELLATION_THRESHOLD * sum_sq_x) & (
        sq_dev_y > _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for row, column in np.argwhere(is_eligible & ~is_stable):
        correlation[row, column] = _two_pass_correlation(left[row], right[column])
    return shared_days.astype(np.int64), np.where(
        is_eligible, correlation.round(_DECIMALS).clip(-1, 1), np.nan
    )


def _top_k_peers(
    symbols: np.ndarray,
    peers: np.ndarray,
    shared_days: np.ndarray,
    scores: np.ndarray,
    count: int,
) -> pa.Table:
    """Return the top `count` scores per row. Peers are already sorted, so a stable sort breaks ties by peer."""
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    rows, ranks = np.nonzero(~np.isnan(np.take_along_axis(scores, top_indices, axis=1)))
    columns = top_indices[rows, ranks]
    return pa.table(
        {
            "symbol": pa.array(symbols[rows], pa.string()),
            "peer": pa.array(peers[columns], pa.string()),
            "shared_days": shared_days[rows, columns],
            "correlation": scores[rows, columns],
        }
    )


def _as_matrix(series: pa.ListArray) -> np.ndarray:
    """Pivot to one row per series and one column per date shared by at least two series. NaN means missing."""
    points = series.flatten()
    _, date_indices, date_counts = np.unique(
        points.field("day").to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = date_counts > 1
    mask = is_shared[date_indices]
    columns = np.cumsum(is_shared)[date_indices] - 1
    matrix = np.full((len(series), is_shared.sum()), np.nan)
    matrix[series.value_parent_indices().filter(mask), columns[mask]] = points.field(
        "daily_return"
    ).filter(mask)
    return matrix


def _top_k_peers_in_tile(tile: pa.Table, count: int, min_days: int) -> pa.Table:
    tile = tile.sort_by("symbol")
    returns = _as_matrix(tile["series"].combine_chunks())
    symbols = tile["symbol"].to_numpy()
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = blocks == low_block
    right = blocks == high_block
    with np.errstate(all="ignore"):
        shared_days, scores = _correlate(returns[left], returns[right], min_days)
    if low_block == high_block:
        scores = np.fmin(scores, scores.T)
        np.fill_diagonal(scores, np.nan)
        return _top_k_peers(symbols, symbols, shared_days, scores, count)
    left_peers = _top_k_peers(symbols[left], symbols[right], shared_days, scores, count)
    return pa.concat_tables(
        [
            left_peers,
            _top_k_peers(symbols[right], symbols[left], shared_days.T, scores.T, count),
        ]
    )


def find_most_correlated_peers(
    returns: DataFrame,
    members: DataFrame,
    count: int,
    min_days: int,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's top `count` peers in the same `industry`, ranked by daily return correlation.

    A pair needs at least `min_days` dates on which both have a return, and neither may be constant over those dates.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        return _top_k_peers_in_tile(tile, count, min_days)

    block_counts = members.groupBy("industry").agg(
        F.ceil(F.count("*") / block_symbols).alias("blocks")
    )
    assignments = skew_join(members, block_counts, ["industry"]).withColumn(
        "block", F.pmod(F.xxhash64("symbol"), "blocks")
    )
    point = F.struct(F.unix_date("bar_date").alias("day"), "daily_return")
    series = (
        returns.dropna(subset="daily_return")
        .groupBy("symbol")
        .agg(F.collect_list(point).alias("series"))
        .filter(F.size("series") >= min_days)
    )
    candidates = (
        series.join(assignments, "symbol")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .groupBy("industry", "low_block", "high_block")
        .applyInArrow(
            process_tile,
            "symbol string, peer string, shared_days bigint, correlation double",
        )
    )
    # Spark also applies the rank limit before the shuffle, so each symbol's window partition stays small.
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    )
    return (
        candidates.withColumn("peer_rank", rank)
        .filter(F.col("peer_rank") <= count)
        .select("symbol", "peer", "peer_rank", "shared_days", "correlation")
    )
