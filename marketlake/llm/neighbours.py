"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

Each vector is assigned to the partition that a `Router` predicts as most probable. A query probes its
most probable partitions and ranks all of their vectors by exact distance. Vector DataFrames must have
the columns `vec_id` and `embedding`; other columns are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import lengths_to_offsets, run_start_mask
from marketlake.llm.routing import Router, TwoLevelRouter
from marketlake.llm.tasks import limit_arrow_batches, broadcast_with_code
from marketlake.session import checkpoint

SAMPLE_ROWS = 16_384
TILE_ROWS = 4_096

# Maximum total weights across all routers for one dimensionality, which caps their broadcast at 64 MB.
MAX_ROUTER_WEIGHTS = 1 << 24

_SAMPLE_ROWS_PER_PARTITION = 32
_CALIBRATION_QUERIES = 128
_QUERY_BATCH_SIZE = 128
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class PartitionedIndex:
    """Index for one dimensionality: the valid `vectors` with their partition id `part`, partition `sizes` and router."""

    vectors: DataFrame
    sizes: np.ndarray
    router: Router | TwoLevelRouter
    dimensions: int


VectorIndex = dict[int, PartitionedIndex]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _to_matrix(lists: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(-1, dimensions)


def _count_partition_sizes(df: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(partitions)])


def _sampling_hash() -> Column:
    """Hash `vec_id` to a value in [0, 1) for deterministic sampling."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(1 << 52)) / (1 << 52)


def _fit_router(
    lists: pa.ChunkedArray,
    partitions: float,
    dimensions: int,
    neighbours: int,
    recall: float,
) -> Router:
    """Fit a router with up to `partitions` partitions, limited by the sample size."""
    sample = _to_matrix(lists, dimensions) if len(lists) else np.zeros((1, dimensions))
    max_partitions = int(
        max(min(partitions, len(sample) / _SAMPLE_ROWS_PER_PARTITION), 1)
    )
    return Router(sample, max_partitions.bit_length() - 1, neighbours, recall)


def _partition_vectors(
    vectors: DataFrame, router: Router | TwoLevelRouter, dimensions: int
) -> PartitionedIndex:
    broadcast_router = broadcast_with_code(vectors.sparkSession, router)

    @F.arrow_udf("long")
    def assign_partition(lists: pa.Array) -> pa.Array:
        return pa.array(broadcast_router.value.assign(_to_matrix(lists, dimensions)))

    assigned_df = checkpoint(vectors.withColumn("part", assign_partition("embedding")))
    return PartitionedIndex(
        assigned_df,
        _count_partition_sizes(assigned_df, router.partitions),
        router,
        dimensions,
    )


def _subpartition_index(
    sub_index: PartitionedIndex,
    partitions: float,
    fit_router: Callable[..., Router],
    sample_rows: int,
) -> PartitionedIndex:
    """Split each partition with a second-level router, fitted on an executor from a sample of that partition."""
    size_fractions = sub_index.sizes / sub_index.sizes.sum()

    def fit_branch(sample: pa.Table) -> pa.Table:
        router = fit_router(
            sample.sort_by("place")["embedding"],
            partitions * size_fractions[sample["part"][0].as_py()],
        )
        return pa.table(
            {"part": sample["part"][:1], "router": [cloudpickle.dumps(router)]}
        )

    oversampled_df = sub_index.vectors.filter(
        _sampling_hash() * F.lit(sub_index.sizes.tolist())[F.col("part")]
        <= 2 * sample_rows
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("part").orderBy(_sampling_hash(), "embedding")
    )
    sample_df = oversampled_df.withColumn("place", sample_rank).filter(
        F.col("place") <= sample_rows
    )
    pickled_routers = dict(
        sample_df.groupBy("part")
        .applyInArrow(fit_branch, "part long, router binary")
        .collect()
    )
    branches = [
        (
            cloudpickle.loads(pickled_routers[part])
            if part in pickled_routers
            else fit_router([], 1)
        )
        for part in range(len(size_fractions))
    ]
    return _partition_vectors(
        sub_index.vectors,
        TwoLevelRouter(sub_index.router, branches),
        sub_index.dimensions,
    )


def _calibrate_probes(
    sub_index: PartitionedIndex,
    sample_queries: pa.Table,
    neighbours: int,
    recall: float,
) -> int:
    """Return the number of probes needed to reach the target `recall` on the sample queries."""
    queries = sub_index.vectors.sparkSession.createDataFrame(sample_queries)
    exact_df = F.broadcast(
        _search_partitioned_index(
            sub_index, queries, neighbours, sub_index.router.partitions, TILE_ROWS
        )
    )
    neighbour_parts_df = (
        sub_index.vectors.select("vec_id", "part")
        .join(exact_df, "vec_id")
        .select("query_id", "vec_id", "part")
        .distinct()
    )
    ranked_parts = sub_index.router.rank(
        _to_matrix(sample_queries["embedding"], sub_index.dimensions)
    )
    probe_ranks = dict(
        zip(
            sample_queries["vec_id"].to_pylist(),
            np.argsort(ranked_parts, axis=1),
            strict=True,
        )
    )
    return (
        int(
            np.quantile(
                [
                    probe_ranks[query_id][part]
                    for query_id, _, part in neighbour_parts_df.collect()
                ]
                or 0,
                recall,
                method="higher",
            )
        )
        + 1
    )


def build_index(
    vectors: DataFrame,
    neighbours: int = 10,
    recall: float = 0.96,
    sample_rows: int = SAMPLE_ROWS,
    partitions: int | None = None,
) -> VectorIndex:
    """Build an index for each dimensionality by learning partitions and assigning every vector to one.

    `partitions` is an upper bound and defaults to half the square root of the row count. A router is fitted on
    at most `sample_rows` vectors and needs 32 per partition; if the sample is too small, second-level routers
    are fitted on executors. The probe count is calibrated to reach `recall` on the top `neighbours` results.

    Rows are dropped if the id is null, or the vector is null, all zeros, or has a null or non-finite component.
    """
    valid_df = _filter_valid_vectors(vectors)
    embedding_size = F.size("embedding")
    index = {}
    limit_arrow_batches(vectors.sparkSession)
    for dimensions, row_count in valid_df.groupBy(embedding_size).count().collect() or [
        (1, 0)
    ]:
        subset_df = valid_df.filter(embedding_size == dimensions)
        target_partitions = min(
            partitions or row_count**0.5 / 2, MAX_ROUTER_WEIGHTS / dimensions
        )
        sample = (
            subset_df.filter(_sampling_hash() * row_count <= 2 * sample_rows)
            .orderBy(_sampling_hash(), "embedding")
            .limit(sample_rows)
            .toArrow()
        )
        fit_router = partial(
            _fit_router, dimensions=dimensions, neighbours=neighbours, recall=recall
        )
        sub_index = _partition_vectors(
            subset_df, fit_router(sample["embedding"], target_partitions), dimensions
        )
        if (
            row_count > len(sample) > 0
            and target_partitions >= 2 * sub_index.router.partitions
        ):
            sub_index = _subpartition_index(
                sub_index, target_partitions, fit_router, sample_rows
            )
            sub_index.router.probes = _calibrate_probes(
                sub_index, sample[:_CALIBRATION_QUERIES], neighbours, recall
            )
        index[dimensions] = sub_index
    return index


def _route_queries(
    sub_index: PartitionedIndex, queries: DataFrame, neighbours: int, probes: int
) -> DataFrame:
    """Return one row per query and probed partition, going beyond `probes` if needed to get enough candidates."""
    broadcast_router = broadcast_with_code(queries.sparkSession, sub_index.router)
    sizes = sub_index.sizes
    dimensions = sub_index.dimensions

    def route_batch(lists: pa.Array) -> pa.Array:
        ranked_parts = broadcast_router.value.rank(_to_matrix(lists, dimensions))
        ranked_sizes = sizes[ranked_parts]
        probe_mask = (
            (np.arange(len(sizes)) < probes)
            | (ranked_sizes.cumsum(axis=1) - ranked_sizes <= neighbours)
        ) & (ranked_sizes > 0)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)).astype(np.int32),
            ranked_parts[probe_mask],
        )

    @F.arrow_udf("array<long>")
    def select_partitions(lists: pa.Array) -> pa.Array:
        batch_starts = range(0, len(lists) or 1, _QUERY_BATCH_SIZE)
        return pa.concat_arrays(
            [
                route_batch(lists.slice(start, _QUERY_BATCH_SIZE))
                for start in batch_starts
            ]
        )

    valid_df = (
        _filter_valid_vectors(queries)
        .filter(F.size("embedding") == dimensions)
        .distinct()
    )
    routed_df = checkpoint(valid_df.withColumn("parts", select_partitions("embedding")))
    return routed_df.select(
        F.col("vec_id").alias("query_id"), "embedding", F.explode("parts").alias("part")
    )


def _limit_duplicate_vectors(
    ids: np.ndarray, points: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `max_copies` smallest ids per group of identical vectors, since larger ids always lose the tie-break."""
    _, group_ids = np.unique(
        points.view(f"V{8 * points.shape[1]}").ravel(), return_inverse=True
    )
    order = np.lexsort([ids, group_ids])
    order = order[run_start_mask(group_ids[order]) | run_start_mask(ids[order])]
    keep_indices = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < max_copies
    ]
    return ids[keep_indices], points[keep_indices]


def _rerank(
    queries: pa.Table, candidates: pa.Table, dimensions: int, neighbours: int
) -> pa.Table:
    """Return each query's nearest neighbours within one tile.

    Candidates are shortlisted using a matrix product with a tolerance for rounding error, then ranked by exact distance.
    """
    if not len(queries) or not len(candidates):
        return _RESULT_SCHEMA.empty_table()
    ids, points = _limit_duplicate_vectors(
        candidates["vec_id"].to_numpy(),
        _to_matrix(candidates["embedding"], dimensions),
        neighbours + 1,
    )
    sq_norms = np.einsum("ij,ij->i", points, points)
    kth = min(neighbours, len(ids) - 1)
    results = []
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids, query_points = batch["query_id"].to_numpy(), _to_matrix(
            batch["embedding"], dimensions
        )
        sq_norm_sums = (
            np.einsum("ij,ij->i", query_points, query_points)[:, None] + sq_norms
        )
        approx_sq_dists = sq_norm_sums - 2 * query_points @ points.T
        tolerance = sq_norm_sums * (dimensions * 1e-15)
        threshold = np.partition(approx_sq_dists + tolerance, kth, axis=1)[:, [kth]]
        rows, columns = np.nonzero(
            ~(approx_sq_dists - tolerance > threshold) & (query_ids[:, None] != ids)
        )
        chunks = np.array_split(np.arange(len(rows)), len(rows) // TILE_ROWS + 1)
        scores = np.concatenate(
            [
                np.linalg.norm(
                    query_points[rows[chunk]] - points[columns[chunk]], axis=1
                )
                for chunk in chunks
            ]
        )
        order = np.lexsort([ids[columns], scores, rows])
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < neighbours]
        results.append(
            pa.record_batch(
                [query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(results)


def search(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 10,
    probes: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's approximate nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and exact distance `score`.

    `probes` overrides the index's calibrated probe count; probing every partition gives an exact search.
    To handle skew, each partition's vectors and queries are hashed into blocks of about `tile_rows` rows,
    which spreads a large or frequently probed partition across many tasks.

    A query never matches its own id, and ties are broken by the smaller `vec_id`. If there are fewer than
    `neighbours` candidates, all are returned. Duplicate ids are returned once, with their minimum distance.
    A query is only compared with vectors of the same dimensionality, and returns no rows if there are none
    or if it fails the validation in `build_index`.
    """
    results = (
        _search_partitioned_index(sub_index, queries, neighbours, probes, tile_rows)
        for sub_index in index.values()
    )
    return reduce(DataFrame.union, results)


def _search_partitioned_index(
    sub_index: PartitionedIndex,
    queries: DataFrame,
    neighbours: int,
    probes: int | None,
    tile_rows: int,
) -> DataFrame:
    routed_df = _route_queries(
        sub_index, queries, neighbours, probes or sub_index.router.probes
    )
    dimensions = sub_index.dimensions

    def count_blocks(sizes: np.ndarray) -> Column:
        return F.lit((sizes // tile_rows + 1).tolist())[F.col("part")].cast("long")

    def assign_tiles(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted_df = df.withColumn(
            salt_col, F.pmod(F.xxhash64(id_col), block_counts[salt_col])
        )
        return salted_df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0).cast("long"), block_counts[replica_col] - 1)),
        )

    def rerank_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _rerank(tile_queries, tile_vectors, dimensions, neighbours)

    block_counts = {
        "query_block": count_blocks(
            _count_partition_sizes(routed_df, len(sub_index.sizes))
        ),
        "vector_block": count_blocks(sub_index.sizes),
    }
    grouped_queries = assign_tiles(
        routed_df, "query_id", "query_block", "vector_block"
    ).groupBy("part", *block_counts)
    grouped_vectors = assign_tiles(
        sub_index.vectors, "vec_id", "vector_block", "query_block"
    ).groupBy("part", *block_counts)
    candidates_df = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        rerank_tile, "query_id long, vec_id long, score double"
    )

    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    top_k_df = candidates_df.withColumn(
        "rank", F.dense_rank().over(rank_window)
    ).filter(F.col("rank") <= neighbours)
    deduplicated_df = top_k_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return deduplicated_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, neighbours: int = 10
) -> float:
    """Return the fraction of the queries' exact nearest neighbours that `search` finds, or 1 if there are none."""
    max_partitions = max(sub_index.router.partitions for sub_index in index.values())
    exact_df = search(index, queries, neighbours, probes=max_partitions).select(
        "query_id", "vec_id"
    )
    joined_df = exact_df.join(
        search(index, queries, neighbours), ["query_id", "vec_id"], "left"
    )
    found_count, expected_count = joined_df.agg(F.count("rank"), F.count("*")).first()
    return found_count / expected_count if expected_count else 1.0
