"""Read and maintain the symbol table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import HISTORY
from marketlake.functions.documents import get_string
from marketlake.operators.info import extract_from_latest_profile
from marketlake.operators.merge import MATCHED_COLUMN, bulk_update
from marketlake.operators.symbols import (
    catalog,
    find_delisted,
    lookup_symbols,
    register_history,
    register_profiles,
    set_delisted,
)
from marketlake.plans.steps import read_dataset_state
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.store_files import (
    REGISTRATION_LIST_PATTERN,
    WATCH_LIST_PATTERN,
    scan_symbol_list,
)

LONG_OVERDUE = datetime(2000, 1, 1, tzinfo=UTC)


def symbol_catalog(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    active_only: bool = False,
) -> DataFrame:
    """List all symbols with their initial and their recorded datasets."""
    lake = Lake(spark, data_dir, lake_dir)
    return catalog(lake.read(tables.SYMBOLS), lake.read(tables.SYNC_STATE), active_only)


def lookup_symbol_profiles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Look up the profile of every symbol on the manually maintained watch lists."""
    lake = Lake(spark, data_dir, lake_dir)
    watch_list = scan_symbol_list(lake.read(tables.STORE_FILES), WATCH_LIST_PATTERN)
    return lookup_symbols(watch_list, lake.read(tables.SYMBOLS))


def register_symbols(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    exchange: str = "NYSE Arca",
    country: str = "United States",
    asset_type: str = "etf",
    due: datetime = LONG_OVERDUE,
) -> DataFrame:
    """Upsert the symbols on the registration lists so that their history gets fetched.

    The symbol and state tables are updated atomically. Returns every symbol after the upsert,
    with the `action` taken on it.
    """
    lake = Lake(spark, data_dir, lake_dir)
    existing_symbols = lake.read(tables.SYMBOLS)
    state = lake.read(tables.SYNC_STATE)
    registrations = scan_symbol_list(
        lake.read(tables.STORE_FILES), REGISTRATION_LIST_PATTERN
    )
    attributes = {"country": country, "exchange": exchange, "asset_type": asset_type}
    lake.publish_together(
        lambda: lake.stage(
            tables.SYMBOLS,
            register_profiles(existing_symbols, registrations, attributes),
        ),
        lambda: lake.stage(
            tables.SYNC_STATE, register_history(state, registrations, due)
        ),
    )

    lookup_results = lookup_symbols(registrations, existing_symbols).select(
        "symbol", "found"
    )
    action = (
        F.when(F.col("found"), "updated")
        .when(~F.col("found"), "inserted")
        .otherwise("unchanged")
    )
    history_state = read_dataset_state(lake, HISTORY).select(
        "symbol",
        *(
            F.col(name).alias(f"history_{name}")
            for name in ("record", "next_update", "last_update")
        ),
    )
    return (
        lake.read(tables.SYMBOLS)
        .join(lookup_results, "symbol", "left")
        .select(
            "symbol", action.alias("action"), "name", "sector", *attributes, "delisted"
        )
        .join(history_state, "symbol", "left")
    )


def mark_delisted(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Mark active symbols with no daily bar for over 30 days as delisted in the symbol and state tables.

    Existing delisted flags are never cleared.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    symbols = lake.read(tables.SYMBOLS)
    state = lake.read(tables.SYNC_STATE)
    delisting_status = find_delisted(state, as_of)
    newly_delisted = delisting_status.filter("newly_delisted")
    lake.publish_together(
        lambda: lake.stage(tables.SYMBOLS, set_delisted(symbols, newly_delisted, True)),
        lambda: lake.stage(
            tables.SYNC_STATE, set_delisted(state, newly_delisted, True)
        ),
    )
    return delisting_status


def update_sectors_from_info(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite each symbol's sector with the value from its latest profile, even if that value is null."""
    lake = Lake(spark, data_dir, lake_dir)
    symbols = lake.read(tables.SYMBOLS)
    sector = get_string("sector").alias("sector")
    sectors = checkpoint(
        extract_from_latest_profile(lake.read(tables.INFO_FEED), "sector", sector)
    )
    updated = bulk_update(
        symbols.withColumn("old_sector", F.col("sector")), sectors, ["symbol"]
    )
    lake.replace(tables.SYMBOLS, updated.drop("old_sector", MATCHED_COLUMN))
    is_changed = ~F.col("sector").eqNullSafe(F.col("old_sector"))
    return updated.select(
        "symbol", MATCHED_COLUMN, "old_sector", "sector", is_changed.alias("changed")
    )
