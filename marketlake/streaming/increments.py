"""Micro-batch processing of newly landed files.

The streams keep their state in lake tables instead of using watermarks, because late data must never
be dropped: the vendor corrects bars that are years old. Spark's checkpoint tracks the processed files.
Replaying a micro-batch after a restart is safe because every merge is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import session
from marketlake.sources.lake import Lake

_CHUNKS_PER_TASK = 100


def _rebalance_micro_batch(batch_df: DataFrame) -> DataFrame:
    """Repartition a large micro-batch into partitions of bounded size, regardless of the input file layout.

    Chunks of adjacent rows stay together, so map-side aggregation still reduces a fetch to a few rows before a shuffle.
    A file is always read in the same order, so a retried task produces the same chunks.
    """
    row_count = batch_df.count()
    if row_count <= session.ROWS_PER_TASK:
        return batch_df
    chunk_id = F.floor(
        F.monotonically_increasing_id() / (session.ROWS_PER_TASK / _CHUNKS_PER_TASK)
    )
    return batch_df.repartition(
        session.estimate_task_count(batch_df.sparkSession, row_count), chunk_id
    )


def consume_stream(
    lake: Lake, name: str, stream: DataFrame, process_batch: Callable[[DataFrame], None]
) -> None:
    """Call `process_batch` on each micro-batch of data landed since the stream `name` last ran on this lake."""

    def handle_micro_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        with session.cached(_rebalance_micro_batch(batch_df)) as cached_df:
            process_batch(cached_df)

    query = (
        stream.writeStream.foreachBatch(handle_micro_batch)
        .option("checkpointLocation", lake.folder.path(f"streams/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
