"""Tests for joins on skewed keys."""

from pyspark.sql import functions as F

from marketlake.operators.joins import skew_join


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(
    spark, many_tasks, configure
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    id_col = F.col("id")
    # AQE measures skew in compressed bytes, so the rows need content that compresses poorly.
    columns = {
        "key": F.when(id_col % 2 == 0, 0).otherwise(id_col),
        "content": F.md5(id_col.cast("string")),
    }
    skewed_df = spark.range(80_000, numPartitions=16).withColumns(columns)
    key_counts_df = skewed_df.groupBy("key").count()

    def get_partition_sizes(joined_df) -> list[int]:
        return (
            joined_df.select("content", F.spark_partition_id().alias("task"))
            .toPandas()
            .task.value_counts()
            .tolist()
        )

    assert max(get_partition_sizes(skewed_df.join(key_counts_df, "key"))) > 40_000
    partition_sizes = get_partition_sizes(skew_join(skewed_df, key_counts_df, ["key"]))
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) < 10_000
