"""Operators for the symbol dimension: time zones, lookups, registration and delisting."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.datasets import CADENCES, HISTORY, NEWS
from marketlake.functions.columns import is_true
from marketlake.functions.text import symbol_initial
from marketlake.functions.times import timestamp_literal, valid_zone
from marketlake.operators.joins import skew_join
from marketlake.operators.merge import MATCHED_COLUMN, update_from, update_where

PROFILE_COLUMNS = (
    "name",
    "sector",
    "industry",
    "country",
    "exchange",
    "asset_type",
    "delisted",
)

# A listed symbol with no daily bar for longer than this is considered delisted.
DELISTING_INACTIVITY_PERIOD = timedelta(days=30)


def with_time_zone(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add a `zone` column with the symbol's exchange time zone, or UTC if it is missing or invalid."""
    zones = symbols.select("symbol", valid_zone("exchange_tz").alias("zone"))
    return skew_join(df, zones, ["symbol"], "left").fillna({"zone": "UTC"})


def select_classified_symbols(symbols: DataFrame, label_column: str) -> DataFrame:
    """Select `symbol` and `label_column` (such as sector or industry), dropping null or empty labels."""
    return symbols.filter(F.col(label_column) != "").select("symbol", label_column)


def list_symbols(symbols: DataFrame, active_only: bool = False) -> DataFrame:
    """Return symbols with an `active` flag, which is false only for those known to be delisted."""
    flagged = symbols.select("symbol", (~is_true("delisted")).alias("active"))
    return flagged.filter("active") if active_only else flagged


def lookup_symbols(wanted: DataFrame, symbols: DataFrame) -> DataFrame:
    """Left join the requested symbols to their profiles and add a `found` flag."""
    profiles = symbols.select("symbol", F.lit(True).alias("found"), *PROFILE_COLUMNS)
    return wanted.join(profiles, "symbol", "left").fillna({"found": False})


def catalog(
    symbols: DataFrame, state: DataFrame, active_only: bool = False
) -> DataFrame:
    """Return each symbol with its shard (initial), recorded datasets and latest update time."""
    recorded_datasets = (
        state.filter("record")
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list("dataset")).alias("datasets"),
            F.max("last_update").alias("last_update"),
        )
    )
    return (
        list_symbols(symbols, active_only)
        .join(recorded_datasets, "symbol", "left")
        .select(
            "symbol",
            symbol_initial("symbol").alias("shard"),
            "active",
            F.coalesce("datasets", F.array()).alias("datasets"),
            "last_update",
        )
    )


def _upsert(
    target: DataFrame, keys: DataFrame, values: Mapping[str, object]
) -> DataFrame:
    joined = target.join(keys.withColumn("_chosen", F.lit(True)), keys.columns, "full")
    return update_where(joined, F.col("_chosen"), values).drop("_chosen")


def set_delisted(
    df: DataFrame, selected_symbols: DataFrame, delisted: bool
) -> DataFrame:
    """Set `delisted` on every row matching `selected_symbols`, which must have no duplicate symbols."""
    flags = selected_symbols.select("symbol", F.lit(delisted).alias("delisted"))
    return update_from(df, flags, ["symbol"]).drop(MATCHED_COLUMN)


def register_profiles(
    symbols: DataFrame, listed_symbols: DataFrame, attributes: Mapping[str, str]
) -> DataFrame:
    """Upsert `listed_symbols` into the symbol table, setting `attributes` and clearing `delisted`."""
    return _upsert(symbols, listed_symbols, {**attributes, "delisted": False})


def register_history(
    state: DataFrame, listed_symbols: DataFrame, due_at: datetime
) -> DataFrame:
    """Upsert state so that daily history for `listed_symbols` is due at `due_at`, and clear their `delisted` flag."""
    history_keys = listed_symbols.withColumn("dataset", F.lit(HISTORY))
    scheduled = _upsert(
        state, history_keys, {"record": True, "next_update": timestamp_literal(due_at)}
    )
    return set_delisted(scheduled, listed_symbols, False)


def build_missing_state_rows(
    state: DataFrame, symbols: DataFrame, as_of: datetime
) -> DataFrame:
    """Build missing state rows for known symbols. Rows for listed symbols, and all news rows, are due at `as_of`.

    A symbol is delisted if any of its state rows is flagged. The symbol table is only a fallback
    for symbols with no non-null flag in the state table.
    """
    state_summary = state.groupBy("symbol").agg(
        F.bool_or("delisted").alias("claimed"), F.collect_set("dataset").alias("has")
    )
    known_symbols = state_summary.join(
        symbols.select("symbol", "delisted"), "symbol", "full"
    )
    missing_datasets = F.array_except(
        F.lit(list(CADENCES)), F.coalesce("has", F.array())
    )
    delisted = F.coalesce("claimed", "delisted")
    missing_rows = known_symbols.select(
        "symbol",
        F.explode(missing_datasets).alias("dataset"),
        delisted.alias("delisted"),
    )
    return missing_rows.withColumn(
        "next_update",
        F.when(
            ~F.col("delisted") | (F.col("dataset") == NEWS), timestamp_literal(as_of)
        ),
    )


def find_delisted(state: DataFrame, as_of: datetime) -> DataFrame:
    """Return each symbol's daily history state, flagging listed but inactive symbols as `newly_delisted`."""
    is_inactive = F.col("last_day") < timestamp_literal(
        as_of - DELISTING_INACTIVITY_PERIOD
    )
    newly_delisted = is_true(~F.col("delisted") & is_inactive)
    return state.filter(F.col("dataset") == HISTORY).select(
        "symbol",
        "last_day",
        newly_delisted.alias("newly_delisted"),
        (newly_delisted | F.col("delisted")).alias("delisted"),
    )
