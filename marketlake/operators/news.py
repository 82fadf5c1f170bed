"""Parse and deduplicate news articles, and link them to symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_true, with_column_evaluated_once
from marketlake.functions.documents import get_string, with_document
from marketlake.functions.times import to_local_date, parse_utc_timestamp
from marketlake.operators.asof import attach_adjacent_values
from marketlake.operators.feeds import ValidationResult, split_valid_rows
from marketlake.operators.flatten import flatten_news, extract_typed_paths
from marketlake.operators.joins import skew_join
from marketlake.operators.merge import ARRIVAL_ORDER, keep_first, filter_new_keys
from marketlake.operators.symbols import with_time_zone
from marketlake.session import checkpoint

LINK_KEY = ("symbol", "id")


def parse_articles(feed: DataFrame) -> DataFrame:
    """Add the article `id`, `title` and `published_at` columns. The id is null if it cannot be parsed."""
    content_id = F.nullif(get_string("content.id"), F.lit(""))
    metadata_columns = {
        "title": get_string("content.title"),
        "published_at": parse_utc_timestamp(get_string("content.pubDate")),
    }
    documents = with_document(feed, "content.id", "content.title", "content.pubDate")
    return (
        with_column_evaluated_once(documents, "id", content_id)
        .withColumns(metadata_columns)
        .drop("document")
    )


def validate_articles(parsed: DataFrame) -> ValidationResult:
    """Split the output of `parse_articles` into valid rows and rejected rows that have no article id."""
    raw = parsed.drop("id", "title", "published_at")
    return split_valid_rows(
        parsed, raw, F.col("id").isNotNull(), "no readable article id"
    )


def insert_news(stored: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the first version of each article not yet stored, with its payload flattened into `fields`."""
    candidates = articles.select("id", "title", "payload", "fetched_at", *ARRIVAL_ORDER)
    new_articles = filter_new_keys(keep_first(candidates, ["id"]), stored, ["id"])
    return new_articles.withColumn("fields", flatten_news("payload")).drop("payload")


def extract_article_links(articles: DataFrame) -> DataFrame:
    """Return the distinct symbol-article pairs with their earliest fetch time."""
    return articles.groupBy(*LINK_KEY).agg(
        F.min("fetched_at").alias("first_fetched_at")
    )


def changed_links(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming links that are new or have an earlier fetch time than the stored link.

    `incoming` is the output of `extract_article_links`. Additional stored columns are preserved.
    """
    stored_links = stored.withColumnRenamed("first_fetched_at", "known_since")
    is_unchanged = is_true(F.col("known_since") <= F.col("first_fetched_at"))
    return (
        incoming.join(stored_links, list(LINK_KEY), "left")
        .filter(~is_unchanged)
        .drop("known_since")
    )


def merge_article_links(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate the links, setting `is_new` on those found only in `incoming`."""
    stored_links = stored.select(*LINK_KEY, F.lit(False).alias("is_new"))
    incoming_links = incoming.select(*LINK_KEY, F.lit(True).alias("is_new"))
    return (
        stored_links.union(incoming_links)
        .groupBy(*LINK_KEY)
        .agg(F.bool_and("is_new").alias("is_new"))
    )


def profile_article_fields(articles: DataFrame) -> DataFrame:
    """Compute the article count and first and last fetch time for each flattened field path and type."""
    fields = articles.select(
        "id", "fetched_at", F.inline(extract_typed_paths("payload"))
    )
    return fields.groupBy("field", "value_type").agg(
        F.count_distinct("id").alias("articles"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def compute_price_reactions(
    articles: DataFrame, prices: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Compute each link's return from the last bar before the local publication date to the first bar after it.

    The publication time comes from the article's first version. Prices are looked up once per symbol
    and date, regardless of the number of articles on that date.
    """
    first_version = F.min(F.struct(*ARRIVAL_ORDER, "published_at")).alias("version")
    links = checkpoint(articles.groupBy(*LINK_KEY).agg(first_version))
    publish_times = (
        links.groupBy("id")
        .agg(F.min("version")["published_at"].alias("published_at"))
        .dropna()
    )
    links = with_time_zone(skew_join(links, publish_times, ["id"]), symbols).withColumn(
        "bar_date", to_local_date("published_at")
    )

    quotes = prices.withColumn("quote", F.struct("bar_date", "price"))
    adjacent_quotes = attach_adjacent_values(
        links.select("symbol", "bar_date").distinct(),
        quotes,
        "symbol",
        "bar_date",
        "quote",
    )
    return skew_join(links, adjacent_quotes, ["symbol", "bar_date"]).select(
        *LINK_KEY,
        "published_at",
        F.col("before.bar_date").alias("before_date"),
        F.col("after.bar_date").alias("after_date"),
        (F.col("after.price") / F.col("before.price") - 1).alias("reaction"),
    )
