"""Reports on past runs."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.ledger import summarize_monthly_health, pair_run_events
from marketlake.sources import tables
from marketlake.sources.lake import Lake


def run_ledger(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the run ledger: one row per run, built from its first start event and its latest end event."""
    lake = Lake(spark, data_dir, lake_dir)
    return lake.replace(
        tables.TASK_RUNS, pair_run_events(lake.read(tables.TASK_EVENTS))
    )


def run_health(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report each task's monthly reliability, run time and vendor API usage."""
    lake = Lake(spark, data_dir, lake_dir)
    return summarize_monthly_health(
        pair_run_events(lake.read(tables.TASK_EVENTS)), lake.read(tables.FETCH_LOG)
    )
