"""Build a training set from raw documents: clean them, mix their sources and write them as token ids.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the
data directory with the labels and the benchmark. All stages but the last preserve the columns of `docs`,
including extra ones. Null text is treated as empty, long texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import decontamination, jobs, mixing, simhash, toxicity
from marketlake.llm.training_order import write_training_order
from marketlake.session import new_temp_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(docs, jobs.build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item from `sf_dir`. Duplicate rows are kept or dropped together."""
    return decontamination.drop_contaminated(
        docs, jobs.read_benchmark_items(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to match its weight.

    A document keeps its id and produces one row per contiguous span sampled in an epoch, with that span
    as its text. Texts without words produce no rows, and duplicate rows count as one document.
    """
    mixed_df = mixing.build_mixed_documents(docs, jobs.plan_weighted_mix(docs))
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return a listing of their contents.

    `output_dir` defaults to a location in the shared directory.
    """
    return jobs.store_token_ids(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage is checkpointed as Parquet under `work_dir` (by default a new path in the shared directory),
    so losing an executor only reruns tasks of the current stage. Token files go to the `tokens` subdirectory.
    If `work_dir` is given, `order` is also written, with each tokenized row's shard and slot in the mix.
    """
    base_dir = work_dir or new_temp_path(spark, "corpus")
    stage_outputs = {}
    docs = jobs.read_table(spark, sf_dir, "documents")
    token_dir = f"{base_dir}/tokens"
    for name, stage in STAGES:
        stage_df = (
            stage(spark, docs, sf_dir, token_dir)
            if stage is write_token_ids
            else stage(spark, docs, sf_dir)
        )
        stage_df.write.parquet(f"{base_dir}/{name}")
        docs = stage_outputs[name] = spark.read.schema(stage_df.schema).parquet(
            f"{base_dir}/{name}"
        )
    if work_dir:
        clean_df = stage_outputs["decontamination"]
        write_training_order(
            clean_df, jobs.plan_weighted_mix(clean_df), token_dir, f"{base_dir}/order"
        )
    return docs
