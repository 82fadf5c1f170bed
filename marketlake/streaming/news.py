"""Streaming job for the news feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import NEWS
from marketlake.plans.news.articles import merge_news_feed
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.tallies import update_file_stats
from marketlake.streaming.increments import consume_stream


def stream_news_dedupe(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    max_files: int | None = None
) -> DataFrame:
    """Deduplicate articles from the news stream, keeping all of their symbol links.

    The first version to arrive is kept, no matter how late a duplicate arrives. Returns every stored
    article with its first fetch time and symbol count.
    """
    lake = Lake(spark, data_dir, lake_dir)

    def process_batch(batch_df: DataFrame) -> None:
        merge_news_feed(lake, batch_df)
        update_file_stats(lake, [NEWS])

    consume_stream(
        lake, "news_dedupe", lake.stream(tables.NEWS_FEED, max_files), process_batch
    )
    link_stats = (
        lake.read(tables.NEWS_LINKS)
        .groupBy("id")
        .agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.count("*").alias("symbol_count"),
        )
    )
    return (
        lake.read(tables.NEWS_ARTICLES)
        .select("id", "batch_id", "title")
        .join(link_stats, "id")
    )
