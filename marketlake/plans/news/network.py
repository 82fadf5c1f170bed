"""Analyze the graph of symbols co-mentioned in news articles."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.co_mentions import compute_centrality, find_co_mention_groups
from marketlake.operators.news import LINK_KEY
from marketlake.plans.news.articles import read_landed_articles
from marketlake.sources.lake import Lake


def _read_distinct_links(lake: Lake) -> DataFrame:
    return read_landed_articles(lake).select(*LINK_KEY).distinct()


def co_mention_groups(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Group symbols into connected components, where an edge joins symbols that share at least two articles."""
    return find_co_mention_groups(_read_distinct_links(Lake(spark, data_dir, lake_dir)))


def co_mention_rank(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, steps: int = 20
) -> DataFrame:
    """Score each symbol's centrality in the co-mention graph using `steps` iterations of weighted PageRank."""
    return compute_centrality(
        _read_distinct_links(Lake(spark, data_dir, lake_dir)), steps
    )
