"""Store news articles and their links to symbols."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import NEWS
from marketlake.operators import news
from marketlake.operators.bloom import probably_among
from marketlake.operators.feeds import FEED_FETCH_KEY, latest_fetch_aggregate
from marketlake.operators.returns import filter_valid_prices
from marketlake.plans.fetches import RefreshSpec, refresh_incrementally
from marketlake.plans.steps import stage_quarantine, stage_revision
from marketlake.session import cached, checkpoint
from marketlake.sources import tables
from marketlake.sources.lake import Lake, StagedWrite
from marketlake.sources.store_files import scan_news_lists


def read_landed_articles(lake: Lake) -> DataFrame:
    """Read every version of the valid articles in the news feed."""
    return news.validate_articles(
        news.parse_articles(lake.read(tables.NEWS_FEED))
    ).accepted


def stage_links(lake: Lake, links: DataFrame) -> list[StagedWrite]:
    """Stage a merge of `extract_article_links` output, Bloom-filtering stored links to reduce the join's shuffle."""
    folders = lake.folders(tables.NEWS_LINKS)
    if not folders:
        return [lake.stage_append(tables.NEWS_LINKS, links)]
    links = checkpoint(links)
    stored = lake.read_folders(tables.NEWS_LINKS, folders, located=True)
    changed = news.changed_links(
        probably_among(stored, links, news.LINK_KEY, links.count()), links
    )
    return stage_revision(lake, tables.NEWS_LINKS, checkpoint(changed), news.LINK_KEY)


def _stage_articles(lake: Lake, articles: DataFrame) -> StagedWrite:
    stored = lake.read(tables.NEWS_ARTICLES)
    if lake.folders(tables.NEWS_ARTICLES):
        stored = probably_among(stored, articles, ["id"], articles.count())
    return lake.stage_append(tables.NEWS_ARTICLES, news.insert_news(stored, articles))


def merge_news_feed(lake: Lake, feed: DataFrame) -> None:
    """Append new articles, merge the links from all versions, and quarantine rows without an id."""
    with cached(news.parse_articles(feed).drop("published_at")) as parsed:
        articles, rejected = news.validate_articles(parsed)
        lake.publish_together(
            lambda: _stage_articles(lake, articles),
            lambda: stage_links(lake, news.extract_article_links(articles)),
            lambda: stage_quarantine(lake, tables.REJECTED_NEWS, rejected),
        )


def news_state(lake: Lake, fetched: DataFrame) -> DataFrame:
    """Add a `record` flag to the fetched state keys, true if the latest fetch had a row that was not quarantined."""
    rejected_counts = (
        lake.read(tables.REJECTED_NEWS)
        .groupBy(*FEED_FETCH_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    latest_rejected = rejected_counts.groupBy("symbol").agg(
        latest_fetch_aggregate().alias("refused")
    )
    has_valid_rows = F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(
        F.col("refused")
    )
    return (
        fetched.join(latest_rejected, "symbol", "left")
        .withColumn("record", has_valid_rows)
        .drop("refused")
    )


NEWS_REFRESH = RefreshSpec(tables.NEWS_LINKS, merge_news_feed, news_state)


def refresh_news(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flatten and store the first version of each landed article, and link it to all its symbols.

    Returns one row per stored article and field.
    """
    lake = Lake(spark, data_dir, lake_dir)
    refresh_incrementally(lake, [NEWS], NEWS_REFRESH)
    return lake.read(tables.NEWS_ARTICLES).select(
        "id", F.explode("fields").alias("field", "value")
    )


def merge_news_links(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the landed article ids into each symbol's stored list, and write the result as CSV."""
    lake = Lake(spark, data_dir, lake_dir)
    stored = (
        scan_news_lists(lake.read(tables.STORE_FILES))
        .select(*news.LINK_KEY)
        .union(lake.read(tables.NEWS_LISTS))
    )
    merged = checkpoint(news.merge_article_links(stored, read_landed_articles(lake)))
    lake.replace(tables.NEWS_LISTS, merged.drop("is_new"))
    return merged


def news_field_census(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Profile the flattened article fields to detect vendor schema drift early."""
    return news.profile_article_fields(
        read_landed_articles(Lake(spark, data_dir, lake_dir))
    )


def news_price_reaction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Measure each linked symbol's price change across an article's publication date."""
    lake = Lake(spark, data_dir, lake_dir)
    prices = filter_valid_prices(lake.read(tables.DAILY_BARS))
    return news.compute_price_reactions(
        read_landed_articles(lake), prices, lake.read(tables.SYMBOLS)
    )
