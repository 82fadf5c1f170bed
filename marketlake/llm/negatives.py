"""Mine hard negatives: rows with a different label that score nearly as high as one of an anchor's positives.

Each positive defines a score window, and an anchor's windows overlap. Their upper bounds partition the
score range into disjoint slots, so a candidate is kept at most once however many windows contain it. The
top k per slot are selected within each task and again after the shuffle. A window's result merges its
own slot with the lower ones, down to the window's lower bound.

The search is exact: every anchor is scored against every row, in tiles of bounded size. Vector tables have
the columns `vec_id`, `label` and `embedding`; other columns are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import lengths_to_offsets
from marketlake.llm.tasks import broadcast_if_small, limit_arrow_batches
from marketlake.session import checkpoint

_ANCHOR_BATCH_SIZE = 64
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
_CANDIDATE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("anchor", "slot", "vec_id", "score")]
)


@dataclass(frozen=True)
class MiningSettings:
    """Configuration for hard negative mining.

    Attributes:
        positives: number of top-scoring rows with the same label to pair with each anchor.
        negatives: maximum number of negatives per anchor-positive pair.
        window: minimum and maximum score of a negative, as a percentage of the positive's score.
        scale: quantization factor; a component x is scored as the integer `floor(scale * x)`.
        tile_rows: approximate number of anchors, and of candidate rows, that a task holds at a time.
    """

    positives: int = 5
    negatives: int = 10
    window: tuple[int, int] = (30, 90)
    scale: int = 256
    tile_rows: int = 8_192

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.tile_rows) < 1:
            raise ValueError(
                "positives, negatives, scale and tile_rows must be positive"
            )
        if not 0 <= self.window[0] <= self.window[1] <= 100:
            raise ValueError("the window must lie between 0 and 100 percent")


def _filter_valid_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Keep the valid rows, adding the vector `length` and a unique `row` id to distinguish duplicates."""
    is_finite = F.forall(
        "embedding",
        lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float("inf")),
    )
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    )
    columns = (
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.size("embedding"),
        F.monotonically_increasing_id(),
    )
    return checkpoint(
        valid.select(*columns).toDF("vec_id", "label", "embedding", "length", "row")
    )


class _Quantized:
    """Integer-quantized vectors stored as doubles. `large` masks those too big for exact float64 inner products."""

    def __init__(self, embeddings: pa.Array | pa.ChunkedArray, scale: int) -> None:
        values = np.asarray(pc.list_flatten(embeddings), np.float64)
        self.points = np.floor(values * scale).reshape(
            len(embeddings), len(values) // len(embeddings)
        )
        self.large = np.einsum("ij,ij->i", self.points, self.points) >= 2**52
        self._small = np.where(self.large[:, None], 0, self.points)

    def scores(self, other: "_Quantized") -> np.ndarray:
        """Return the exact pairwise inner products with the vectors in `other`, clamped to the int64 range."""
        scores = (self._small @ other._small.T).astype(np.int64)
        if self.large.any():
            scores[self.large] = _exact_inner_products(
                self.points[self.large], other.points
            )
        if other.large.any():
            scores[:, other.large] = _exact_inner_products(
                self.points, other.points[other.large]
            )
        return scores


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(to_python_int(left) @ to_python_int(right).T, _LEAST, _MOST)


def _top_k_per_slot(
    scores: np.ndarray, eligible: np.ndarray, anchors: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, slot and column of the top `k` eligible scores per anchor and slot; lower columns win ties."""
    slot_counts = anchors["uppers"].value_lengths().to_numpy()
    padded_indices = lengths_to_offsets(slot_counts)[:-1, None] + np.minimum(
        np.arange(slot_counts.max()), slot_counts[:, None] - 1
    )
    upper_bounds = anchors["uppers"].flatten().to_numpy()[padded_indices]

    # Most scores fall in the last slot, so prune it before sorting.
    last_slot_scores = np.where(
        eligible & (scores <= upper_bounds[:, -1:]), scores, _LEAST
    )
    kth = -min(k, scores.shape[1])
    min_scores = np.maximum(
        np.partition(last_slot_scores, kth, axis=1)[:, kth],
        anchors["lowest"].to_numpy(),
    )
    rows, columns = np.nonzero(
        eligible & (scores >= min_scores[:, None]) & (scores <= upper_bounds[:, :1])
    )
    columns = columns[np.lexsort([~scores[rows, columns], rows])]
    slots = (
        np.minimum(
            (upper_bounds[rows] >= scores[rows, columns][:, None]).sum(axis=1),
            slot_counts[rows],
        )
        - 1
    )
    group_ids = rows * upper_bounds.shape[1] + slots
    in_top_k = np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids) < k
    return rows[in_top_k], slots[in_top_k], columns[in_top_k]


def _top_k_in_tile(
    anchors: pa.Table, candidates: pa.Table, same_label: bool, k: int, scale: int
) -> pa.Table:
    """Return the top `k` candidates in one tile for each anchor and slot."""
    if not len(anchors) or not len(candidates):
        return _CANDIDATE_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    results = []
    ids = candidates["vec_id"].to_numpy()
    quantized = _Quantized(candidates["embedding"], scale)
    unique_labels = pc.unique(candidates["label"])
    candidate_labels = pc.index_in(candidates["label"], unique_labels).to_numpy()
    for batch in anchors.combine_chunks().to_batches(_ANCHOR_BATCH_SIZE):
        anchor_labels = (
            pc.index_in(batch["label"], unique_labels).fill_null(-1).to_numpy()
        )
        eligible = ((anchor_labels[:, None] == candidate_labels) == same_label) & (
            batch["vec_id"].to_numpy()[:, None] != ids
        )
        scores = _Quantized(batch["embedding"], scale).scores(quantized)
        anchor_idx, slots, candidate_idx = _top_k_per_slot(scores, eligible, batch, k)
        results.append(
            pa.record_batch(
                [
                    batch["row"].take(anchor_idx),
                    slots,
                    ids[candidate_idx],
                    scores[anchor_idx, candidate_idx],
                ],
                schema=_CANDIDATE_SCHEMA,
            )
        )
    return pa.Table.from_batches(results)


def _select_top_candidates(
    anchors: DataFrame,
    candidates: DataFrame,
    settings: MiningSettings,
    *,
    same_label: bool,
) -> DataFrame:
    """Return the top candidates per `anchor` and `slot` as `best`, a ranked array of structs with `vec_id` and `score`.

    `uppers` holds the upper bounds of an anchor's slots in descending order, and `lowest` is the lower bound of
    its last slot. Both sides are hash-partitioned into a number of blocks proportional to their size, so a
    frequent label is spread over many tasks.
    """
    keys, k = (
        (["length", "label"], settings.positives)
        if same_label
        else (["length"], settings.negatives)
    )

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.ceil(F.count("*") / settings.tile_rows).alias(block_col)
        )

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        partitioned = df.join(block_counts, keys).withColumn(
            block_col, F.pmod(F.xxhash64("row"), block_col)
        )
        replicated = partitioned.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_block_col) - 1)),
        )
        return replicated.groupBy(*keys, "anchor_block", "row_block")

    def search_tile(tile_anchors: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            tile_anchors, tile_candidates, same_label, k, settings.scale
        )

    block_counts = broadcast_if_small(
        checkpoint(
            count_blocks(anchors, "anchor_block").join(
                count_blocks(candidates, "row_block"), keys
            )
        )
    )
    cogrouped = group_by_tile(anchors, "anchor_block", "row_block").cogroup(
        group_by_tile(candidates, "row_block", "anchor_block")
    )
    tile_top_k = cogrouped.applyInArrow(
        search_tile, "anchor long, slot long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    )
    ranked = tile_top_k.withColumn("rank", rank).filter(F.col("rank") <= k)
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("rank", "vec_id", "score"))
    )
    return ranked.groupBy("anchor", "slot").agg(sorted_candidates.alias("best"))


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with the negative's 1-based `rank` and both scores.

    A score is the inner product of two quantized vectors. Higher scores rank first, and ties go to the smaller
    `vec_id`. Window bounds are inclusive; the window of a score below zero is empty unless its bounds coincide.

    Rows are skipped if the id, label or vector is null, or if a component is null or not finite. Vectors are
    only compared with those of the same length, and an anchor is never matched with its own id. Duplicate
    rows, including anchors, are not deduplicated. Scores are clamped to the int64 range. An anchor without
    positives or negatives produces no rows, and neither does empty input.
    """
    limit_arrow_batches(vectors.sparkSession)
    candidates = _filter_valid_vectors(vectors, settings.scale)
    anchors = _filter_valid_vectors(anchors, settings.scale)

    def lower_bound(score: Column) -> Column:
        return F.ceil(score.cast("decimal(19)") * settings.window[0] / 100).cast("long")

    def upper_bound(score: Column) -> Column:
        return F.floor(score.cast("decimal(19)") * settings.window[1] / 100).cast(
            "long"
        )

    unbounded_anchors = anchors.withColumns(
        {"uppers": F.array(F.lit(_MOST)), "lowest": F.lit(_LEAST)}
    )
    positives = (
        _select_top_candidates(unbounded_anchors, candidates, settings, same_label=True)
        .select("anchor", "best")
        .toDF("row", "positives")
    )
    with_positives = checkpoint(anchors.join(positives, "row"))
    scores = F.col("positives.score")
    bounds = {
        "uppers": F.transform(scores, upper_bound),
        "lowest": lower_bound(F.array_min(scores)),
    }
    negatives_by_slot = _select_top_candidates(
        with_positives.withColumns(bounds).drop("positives"),
        candidates,
        settings,
        same_label=False,
    )

    pairs = with_positives.select("row", "vec_id", F.posexplode("positives")).toDF(
        "anchor", "anchor_id", "slot", "positive"
    )
    current_and_lower_slots = (
        Window.partitionBy("anchor")
        .orderBy("slot")
        .rowsBetween(0, Window.unboundedFollowing)
    )
    top_negatives = F.slice(
        F.flatten(F.collect_list("best").over(current_and_lower_slots)),
        1,
        settings.negatives,
    )
    merged = pairs.join(negatives_by_slot, ["anchor", "slot"], "left").withColumn(
        "best", top_negatives
    )
    triplets = merged.select(
        "anchor_id", "positive", F.posexplode("best").alias("place", "negative")
    )
    return triplets.filter(
        F.col("negative.score") >= lower_bound(F.col("positive.score"))
    ).select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
