"""Deduplication, upserts and updates by key: DataFrame equivalents of SQL `MERGE` and `UPDATE`."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import restrict_to_worklist

# Identifies a feed row and orders record versions from oldest to newest.
ARRIVAL_ORDER = ("batch_id", "seq")

MATCHED_COLUMN = "matched"


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def keep_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by `order`. Nulls sort first.

    Partial aggregation means each task shuffles one row per key, however many duplicates it has.
    """
    return _keep_one_per_key(df, keys, order, F.max_by)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts first by `order`."""
    return _keep_one_per_key(df, keys, order, F.min_by)


def keep_latest_fetch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows from the latest fetch for each key. Rows with a null batch id count as oldest."""
    # Wrap the join key in a struct so that null batch ids still match.
    versioned = df.withColumn("_fetch", F.struct("batch_id"))
    latest_fetches = df.groupBy(*keys).agg(
        F.struct(F.max("batch_id").alias("batch_id")).alias("_fetch")
    )
    return restrict_to_worklist(versioned, latest_fetches, [*keys, "_fetch"]).drop(
        "_fetch"
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Upsert by key, keeping the latest row in full, including its null values.

    Any fetched row supersedes a stored row whose `order` columns are null or missing. The merge is
    idempotent and does not depend on the order in which fetches are applied.
    """
    return keep_latest(union_by_name(stored, incoming), keys, order)


def filter_new_keys(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored`."""
    return incoming.join(stored.select(*keys), list(keys), "left_anti").select(
        *incoming.columns
    )


def replace_rows(
    stored: DataFrame, replacements: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the stored rows whose key is in `replacements`, then insert all replacement rows."""
    return filter_new_keys(stored, replacements, keys).unionByName(replacements)


def upsert_non_null(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys, and update existing rows with the non-null incoming values."""
    value_columns = [name for name in incoming.columns if name not in keys]
    joined = stored.join(
        incoming.select(*keys, F.struct(*value_columns).alias("_new")),
        list(keys),
        "full",
    )
    return joined.withColumns(
        {name: F.coalesce(F.col("_new")[name], name) for name in value_columns}
    ).drop("_new")


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Update columns in the rows that match `condition`, evaluated against the original values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching `target` rows with the non-key columns of `source`, which must be unique by key.

    No rows are inserted, and source nulls overwrite existing values. Adds a `matched` column that
    flags the updated rows.
    """
    value_columns = [name for name in source.columns if name not in keys]
    joined = target.join(
        source.select(*keys, F.struct(*value_columns).alias("_new")), list(keys), "left"
    )
    is_matched = F.col("_new").isNotNull()
    updated = update_where(
        joined, is_matched, {name: F.col("_new")[name] for name in value_columns}
    )
    return updated.withColumn(MATCHED_COLUMN, is_matched).drop("_new")


def bulk_update(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validate `source` and apply `update_from`, raising `ValueError` if it has duplicate keys."""
    duplicate_key = (
        source.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys).first()
    )
    if duplicate_key is not None:
        raise ValueError(
            f"the update source holds {duplicate_key.asDict()} more than once"
        )
    return update_from(target, source, keys)
