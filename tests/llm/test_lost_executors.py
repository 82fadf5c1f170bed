"""Tests that jobs return the same result when executors are lost between steps."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import jobs
from tests.landing import values


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks from a local session, as a cluster does for a lost executor."""
    context = spark.sparkContext._jsc
    context.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for rdd in context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "job",
    [
        jobs.group_near_duplicates,
        jobs.mix_sources,
        jobs.export_token_ids,
        jobs.find_nearest_neighbours,
        jobs.list_manifest,
        jobs.mine_negatives,
    ],
)
def test_executor_loss_after_each_checkpoint_does_not_change_results(
    spark, small_dir, monkeypatch, job: Callable[..., DataFrame]
):
    baseline_df = job(spark, small_dir)
    expected = values(baseline_df)
    original_checkpoint = type(baseline_df).checkpoint
    checkpointed_dfs = []

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(original_checkpoint(df))
        simulate_executor_loss(spark)
        return checkpointed_dfs[-1]

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    assert values(job(spark, small_dir)) == expected and checkpointed_dfs
