"""Read token files, which are sorted by id, in the training order defined by their data mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.mixing import POSITION_COLUMNS, MixPlan, build_mixed_rows
from marketlake.llm.tasks import sanitized_text
from marketlake.llm.token_files import read_token_files
from marketlake.operators.ordered import rank_within_group
from marketlake.session import checkpoint


def write_training_order(
    docs: DataFrame, mix: MixPlan, token_dir: str, path: str
) -> None:
    """Write an index of the token files for `build_mixed_documents(docs, mix)`, sorted by start position in the mix.

    Each row has its `shard`, `slot` and `offset` in the mix, and its `doc_id`, `start` and `n_tokens` in the files.
    Mix rows are ranked in the token file writer's sort order, so rank serves as the join key. Duplicate rows
    have identical token ids and are assigned their positions in order. Document ids may be null or repeated,
    and empty input produces an empty index.
    """
    texts = build_mixed_rows(docs, mix).select(
        "row.doc_id", "row.text", *POSITION_COLUMNS
    )
    digests = texts.select(
        "doc_id", F.xxhash64(sanitized_text()).alias("digest"), *POSITION_COLUMNS
    )
    mix_positions = rank_within_group(checkpoint(digests), [], digests.columns).select(
        "position", *POSITION_COLUMNS
    )
    token_rows = rank_within_group(
        read_token_files(docs.sparkSession, token_dir).drop("ids"), [], ["start"]
    )
    mix_positions.join(token_rows, "position").select(
        *POSITION_COLUMNS, "doc_id", "start", "n_tokens"
    ).orderBy(*POSITION_COLUMNS).write.parquet(path)


def read_in_training_order(
    spark: SparkSession, token_dir: str, order_dir: str, shards: range
) -> DataFrame:
    """Read the token `ids` of the rows that start in the given shards, ordered by shard, slot and offset."""
    order_index = spark.read.parquet(order_dir).filter(F.col("shard").isin(*shards))
    return order_index.join(
        read_token_files(spark, token_dir).select("start", "ids"), "start"
    ).orderBy(*POSITION_COLUMNS)
