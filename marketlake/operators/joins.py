"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast row limit. This many short keys take a few tens of megabytes.
BROADCAST_KEYS = 500_000


def broadcast_if_few(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to short `keys` if their row `count` is within the limit. Larger inputs are left to a shuffle."""
    return F.broadcast(keys) if count <= BROADCAST_KEYS else keys


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that a hot key in `df` can be split across tasks. Key types must match.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A lookup just aggregated by the same key would reuse its partitioning, leaving the hot
    key in one task. Adding the key's hash to the join keys forces a new shuffle on both sides, and
    downstream steps do not inherit that partitioning. A small lookup is still broadcast.
    """
    key_hash = {"_key_hash": F.hash(*keys)}
    joined = df.withColumns(key_hash).join(
        lookup.withColumns(key_hash), [*key_hash, *keys], how
    )
    return joined.drop(*key_hash)


def restrict_to_worklist(
    df: DataFrame, worklist: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Semi-join `df` to `worklist`. A worklist can cover the whole market, so Spark chooses the join strategy."""
    return skew_join(df, worklist.select(*keys), keys, "left_semi").select(*df.columns)


def filter_to_range_of(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter `df` to the min-max range of `column` in `other`, using literal bounds to allow predicate pushdown."""
    min_value, max_value = other.agg(F.min(column), F.max(column)).first()
    return df.filter(F.col(column).between(min_value, max_value))
