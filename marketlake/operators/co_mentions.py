"""The co-mention graph of symbols that appear in the same news articles.

A market summary may mention a third of all symbols, so articles are never expanded into all symbol
pairs. All operations work on the bipartite graph of distinct symbol-article links (`symbol`, `id`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import bitmap_bit_mask, bitmap_word_index
from marketlake.operators.components import connected_components
from marketlake.operators.joins import skew_join
from marketlake.session import checkpoint, run_concurrently

DAMPING = 0.85

# Number of highest-degree ("broad") articles that `count_neighbours` handles separately. They must fit in one bitmask.
BROAD_ARTICLE_THRESHOLD = 63

_ITERATIONS_PER_CHECKPOINT = 5


def _count_by_key(links: DataFrame, key: str, name: str) -> DataFrame:
    return links.groupBy(key).agg(F.count("*").alias(name))


def _find_shared_articles(links: DataFrame) -> DataFrame:
    """Return the articles that mention more than one symbol, with the symbol count as `width`."""
    return _count_by_key(links, "id", "width").filter(F.col("width") > 1)


def _build_co_mention_edges(links: DataFrame) -> DataFrame:
    """Build enough edges to connect all symbols that share at least two articles.

    Two symbols and two articles form a 4-cycle. Each cycle is found once, by enumerating two-hop paths
    (wedges) from its highest-degree node (Chiba and Nishizeki, 1985). No path passes *through* a node of
    higher degree than its start, so the cost of the highest-degree article and symbol is linear in their links.
    """
    shared_links = skew_join(links, _find_shared_articles(links), ["id"])
    shared_links = skew_join(
        shared_links,
        _count_by_key(shared_links, "symbol", "reach").filter(F.col("reach") > 1),
        ["symbol"],
    )

    def build_node(degree_column: str, name_column: str) -> Column:
        is_symbol = F.lit(name_column == "symbol").alias("is_symbol")
        return F.struct(
            F.col(degree_column).alias("degree"),
            is_symbol,
            F.col(name_column).alias("name"),
        )

    symbol = build_node("reach", "symbol")
    article = build_node("width", "id")
    both_directions = F.stack(F.lit(2), symbol, article, article, symbol).alias(
        "middle", "far"
    )
    directed_edges = checkpoint(shared_links.select(both_directions))
    first_hops = directed_edges.filter(
        F.col("far") > F.col("middle")
    ).withColumnRenamed("far", "start")
    wedges = first_hops.join(directed_edges, "middle").filter(
        F.col("start") > F.col("far")
    )
    cycles = (
        wedges.groupBy("start", "far")
        .agg(F.count("*").alias("walks"), F.min("middle.name").alias("anchor"))
        .filter(F.col("walks") > 1)
    )
    # If the endpoints are symbols, connect them. If they are articles, connect all the middle symbols.
    is_symbol = F.col("start.is_symbol")
    endpoint_edges = cycles.filter(is_symbol).select(
        F.col("start.name").alias("one"), F.col("far.name").alias("other")
    )
    middle_edges = skew_join(
        wedges.filter(~is_symbol), cycles, ["start", "far"]
    ).select("middle.name", "anchor")
    return endpoint_edges.union(middle_edges)


def find_co_mention_groups(links: DataFrame) -> DataFrame:
    """Group symbols into connected components, where two symbols are adjacent if they share at least two articles."""
    links = checkpoint(links)
    roots = connected_components(_build_co_mention_edges(links)).toDF("symbol", "root")
    members = (
        links.select("symbol")
        .distinct()
        .join(roots, "symbol", "left")
        .select("symbol", F.coalesce("root", "symbol").alias("group_symbol"))
    )
    group_sizes = _count_by_key(members, "group_symbol", "group_size")
    return skew_join(members, group_sizes, ["group_symbol"]).select(
        "symbol", "group_symbol", "group_size"
    )


def count_neighbours(
    shared_links: DataFrame, broad_articles: int = BROAD_ARTICLE_THRESHOLD
) -> DataFrame:
    """Count the distinct `neighbours` of each integer `node` in the links of shared articles.

    Each article's members are packed into a bitmap of 64-bit words, and a node's neighbours are the union
    of its articles' bitmaps. For the broadest articles, that union is computed once per combination of
    articles rather than once per member. Each node then adds the neighbours found only in its other articles.
    """
    article_bitmaps = shared_links.groupBy(
        "id", bitmap_word_index("node").alias("word")
    ).agg(F.bit_or(bitmap_bit_mask("node")).alias("members"))

    def union_bitmaps(
        links: DataFrame, group_key: str, output_column: str
    ) -> DataFrame:
        return (
            skew_join(links, article_bitmaps, ["id"])
            .groupBy(group_key, "word")
            .agg(F.bit_or("members").alias(output_column))
        )

    top_articles = (
        _count_by_key(shared_links, "id", "width")
        .orderBy(F.desc("width"), "id")
        .limit(broad_articles)
    )
    broad_ids = top_articles.agg(F.sort_array(F.collect_list("id")).alias("ids"))
    bit_positions = F.broadcast(
        broad_ids.select(F.posexplode("ids").alias("place", "id"))
    )
    indexed_links = shared_links.join(bit_positions, "id", "left")
    masks = indexed_links.groupBy("node").agg(
        F.coalesce(F.bit_or(bitmap_bit_mask("place")), F.lit(0)).alias("mask")
    )

    combinations = (
        skew_join(indexed_links.dropna(subset="place"), masks, ["node"])
        .select("mask", "id")
        .distinct()
    )
    broad_bitmaps = union_bitmaps(combinations, "mask", "broadly")
    narrow_bitmaps = union_bitmaps(
        indexed_links.filter(F.col("place").isNull()), "node", "narrowly"
    )
    narrow_only_bits = F.col("narrowly").bitwiseAND(
        F.bitwise_not(F.coalesce("broadly", F.lit(0)))
    )
    broad_counts = broad_bitmaps.groupBy("mask").agg(
        F.sum(F.bit_count("broadly")).alias("common")
    )
    narrow_counts = (
        narrow_bitmaps.join(masks, "node")
        .join(broad_bitmaps, ["mask", "word"], "left")
        .groupBy("node")
        .agg(F.sum(F.bit_count(narrow_only_bits)).alias("own"))
    )
    counts = (
        skew_join(masks, broad_counts, ["mask"], "left")
        .join(narrow_counts, "node", "left")
        .fillna(0)
    )
    return counts.select(
        "node", (F.col("common") + F.col("own") - 1).alias("neighbours")
    )


def _page_rank(
    shared_links: DataFrame, num_nodes: int, steps: int
) -> tuple[DataFrame, float]:
    """Return the PageRank of each node with neighbours, and the single score shared by all isolated nodes.

    Each iteration sums node scores per article and propagates the sums back to the article's members. This
    includes each node's own contribution, which is cancelled by one virtual article per node with a negative weight.

    Both joins use a shuffle, because broadcasting would send all scores and sums through the driver on every iteration.
    """
    nodes = shared_links.groupBy("node").agg(
        F.count("*").alias("articles"), (1 / F.sum(F.col("width") - 1)).alias("gives")
    )
    article_edges = skew_join(shared_links, nodes, ["node"]).select(
        "node", "id", "gives", F.lit(1).alias("takes")
    )
    correction_edges = nodes.select(
        "node", (-1 - F.col("node")).alias("id"), "gives", -F.col("articles")
    )
    edges = checkpoint(article_edges.union(correction_edges))

    num_isolated = num_nodes - nodes.count()
    isolated_score = 1 / max(num_nodes, 1)
    scores = nodes.select("node", F.lit(isolated_score).alias("score"))
    for step in range(1, steps + 1):
        isolated_score = (1 - DAMPING + DAMPING * num_isolated * isolated_score) / max(
            num_nodes, 1
        )
        contribution_sum = F.sum(F.col("score") * F.col("gives"))
        article_sums = (
            skew_join(edges, scores.hint("shuffle_hash"), ["node"])
            .groupBy("id")
            .agg(contribution_sum.alias("pool"))
        )
        score = isolated_score + DAMPING * F.sum(F.col("pool") * F.col("takes"))
        scores = (
            skew_join(edges, article_sums.hint("shuffle_hash"), ["id"])
            .groupBy("node")
            .agg(score.alias("score"))
        )
        if step % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores, isolated_score


def compute_centrality(
    links: DataFrame, steps: int, broad_articles: int = BROAD_ARTICLE_THRESHOLD
) -> DataFrame:
    """Compute each symbol's neighbour count and PageRank, with edges weighted by the number of shared articles."""
    links = checkpoint(links)
    surrogate_id = F.monotonically_increasing_id()
    symbols = checkpoint(
        links.select("symbol").distinct().withColumn("node", surrogate_id)
    )
    articles = checkpoint(
        _find_shared_articles(links).withColumn("number", surrogate_id)
    )
    shared_links = skew_join(skew_join(links, articles, ["id"]), symbols, ["symbol"])
    shared_links = checkpoint(
        shared_links.select("node", F.col("number").alias("id"), "width")
    )

    neighbour_counts, (scores, isolated_score) = run_concurrently(
        links.sparkSession,
        lambda: checkpoint(count_neighbours(shared_links, broad_articles)),
        lambda: _page_rank(shared_links, symbols.count(), steps),
    )
    return (
        symbols.join(neighbour_counts, "node", "left")
        .join(scores, "node", "left")
        .fillna({"neighbours": 0, "score": isolated_score})
        .select("symbol", "neighbours", "score")
    )
