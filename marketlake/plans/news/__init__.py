"""News article ingestion and symbol-level news analytics."""

from marketlake.plans.news.articles import (
    merge_news_links,
    news_field_census,
    news_price_reaction,
    refresh_news,
)
from marketlake.plans.news.network import co_mention_groups, co_mention_rank

__all__ = [
    "co_mention_groups",
    "co_mention_rank",
    "merge_news_links",
    "news_field_census",
    "news_price_reaction",
    "refresh_news",
]
