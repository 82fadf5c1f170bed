"""Helpers for running NumPy code on text columns inside Spark tasks, in chunks of bounded size."""

import pickle
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.arrays import batch_by_cost

ARROW_BATCH_BYTES = 8 << 20
CHUNK_BYTES = 1 << 19
MAX_BROADCAST_ROWS = 500_000


class _CodeShippingWrapper:
    """Pickles a value together with this package's code, so executors do not need the package installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Each Python worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python, since row sizes vary widely within a corpus."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def split_into_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[pa.Array]:
    """Split a column into one or more slices of whole texts, each at most `max_bytes` unless one text is longer."""
    return [
        column[rows]
        for rows in batch_by_cost(pc.binary_length(column).to_numpy() + 1, max_bytes)
    ] or [column]


def apply_to_text(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of the `text` column without a shuffle, returning a column of `return_type`.

    Task memory scales with the chunk size or the longest text, whichever is larger.
    """
    limit_arrow_batches(spark)
    broadcast_func = broadcast_with_code(spark, func)

    @F.arrow_udf(return_type)
    def apply_to_chunks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(chunk)
                for chunk in split_into_chunks(column, chunk_bytes)
            ]
        )

    return apply_to_chunks(sanitized_text())


def record(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def select_document_results(docs: DataFrame, results: Column) -> DataFrame:
    """Select `doc_id` and the fields of the `results` struct for every row of `docs`."""
    return docs.select("doc_id", results.alias("findings")).select(
        "doc_id", "findings.*"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has few rows. Triggers a count; `df` should be narrow and materialized."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def document_identity(docs: DataFrame) -> Column:
    """Build a composite key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    doc_id = docs["doc_id"]
    digest = F.xxhash64(docs["text"])
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), digest.alias("digest")
    ).alias("identity")


def filter_by_identity(docs: DataFrame, identities: DataFrame, how: str) -> DataFrame:
    """Return the rows whose `identity` is in `identities` (`left_semi`) or is not (`left_anti`)."""
    identities = identities.select("identity")
    return docs.join(
        broadcast_if_small(identities),
        document_identity(docs) == identities["identity"],
        how,
    )


def pick_representative_row() -> Column:
    """Return an aggregate that deterministically picks one of the rows sharing a text, as the struct `row`."""
    return F.min_by(F.struct("*"), F.to_json(F.struct("*").dropFields("text"))).alias(
        "row"
    )
