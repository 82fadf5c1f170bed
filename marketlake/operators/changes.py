"""Change detection: separate fetched rows that modify a table from those that match the stored values.

Most refetched bars are identical to the stored ones. These refetches still matter, because an older fetch that
arrives late must not override them. Each is recorded as a *confirmation*: its key, its origin (the arrival order
columns) and the digest of its values. A confirmation applies only while the stored row has that digest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_true, quoted_col
from marketlake.operators.merge import ARRIVAL_ORDER, union_by_name


def row_digest(df: DataFrame, excluded_columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of all columns except the origin and `excluded_columns`. Adding a null column does not change it."""
    hash_inputs = []
    for name, data_type in sorted(df.dtypes):
        if name not in (*ARRIVAL_ORDER, *excluded_columns):
            # xxhash64 skips nulls, so prefix each value with its column name and serialise nested types to JSON.
            value = (
                F.to_json(quoted_col(name)) if "<" in data_type else quoted_col(name)
            )
            hash_inputs += [F.when(quoted_col(name).isNotNull(), name), value]
    return F.xxhash64(*hash_inputs)


def _latest_confirmation(digest: Column) -> Column:
    return F.max(
        F.when(
            digest.isNotNull(),
            F.struct(F.struct(*ARRIVAL_ORDER).alias("origin"), digest.alias("digest")),
        )
    )


def _confirmed_origin(origin: Column, digest: Column) -> Column:
    return F.greatest(
        origin, F.when(F.col("_confirmed.digest") == digest, F.col("_confirmed.origin"))
    )


def compare_versions(
    incoming: DataFrame,
    stored: DataFrame,
    confirmations: DataFrame,
    keys: Sequence[str],
    location_column: str,
) -> DataFrame:
    """Return the latest incoming row per key, unless the stored row or its confirmation is at least as recent.

    Adds the row's `digest`, whether it `is_equal` to the stored row, and the stored row's `location_column` (null
    for a new key). The three inputs are combined in a single aggregation, and stored values are shuffled only as digests.
    """
    value_columns = [name for name in incoming.columns if name not in keys]
    origin = F.struct(*ARRIVAL_ORDER).alias("origin")
    incoming_version = F.struct(
        origin,
        row_digest(incoming, keys).alias("digest"),
        F.struct(*value_columns).alias("row"),
    )
    stored_version = F.struct(
        origin,
        row_digest(stored, [*keys, location_column]).alias("digest"),
        location_column,
    )
    versions = union_by_name(
        incoming.select(*keys, incoming_version.alias("_new")),
        stored.select(*keys, stored_version.alias("_old")),
        confirmations,
    )
    latest_versions = versions.groupBy(*keys).agg(
        F.max_by("_new", "_new.origin").alias("_new"),
        F.max("_old").alias("_old"),
        _latest_confirmation(F.col("digest")).alias("_confirmed"),
    )
    new, old = F.col("_new"), F.col("_old")
    is_newer = old.isNull() | (
        new["origin"] > _confirmed_origin(old["origin"], old["digest"])
    )
    is_equal = is_true(new["digest"] == old["digest"]).alias("is_equal")
    return latest_versions.filter(new.isNotNull() & is_newer).select(
        *keys, "_new.row.*", "_new.digest", is_equal, f"_old.{location_column}"
    )


def with_confirmed_origins(
    stored: DataFrame, confirmations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Set each stored row's origin to that of the latest fetch that wrote or confirmed its values."""
    latest_confirmations = confirmations.groupBy(*keys).agg(
        _latest_confirmation(F.col("digest")).alias("_confirmed")
    )
    origin = _confirmed_origin(F.struct(*ARRIVAL_ORDER), row_digest(stored, keys))
    updated = stored.join(latest_confirmations, list(keys), "left").withColumns(
        {name: origin[name] for name in ARRIVAL_ORDER}
    )
    return updated.select(*stored.columns)
