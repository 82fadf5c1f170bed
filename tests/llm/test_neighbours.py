"""Tests for nearest-neighbour search over learned partitions against a brute-force reference."""

import numpy as np
import pytest

from marketlake.llm import jobs
from marketlake.llm.neighbours import build_index, measure_recall, search
from marketlake.llm.routing import partition_graph, build_knn_graph
from tests.landing import INFINITY, NAN, make_df, values
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(rows: list[tuple], query_ids: list[int]) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows], np.float64)
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(((points - points[ids == query_id][0]) ** 2).sum(axis=1))
        top_k = [
            row for row in np.lexsort([ids, distances])[:11] if ids[row] != query_id
        ][:10]
        neighbours += [
            (query_id, rank, ids[row], distances[row])
            for rank, row in enumerate(top_k, start=1)
        ]
    return neighbours


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 12)) * 2
    return (
        centroids[rng.integers(40, size=count)] + rng.normal(size=(count, 12))
    ).astype(np.float32)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(make_clustered_vectors(2_001), 10)
    partition_ids = partition_graph(graph, 3, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {250, 251}
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8


def test_reaches_target_recall_with_few_probes_on_out_of_sample_vectors(spark):
    vectors = make_df(
        spark, VECTOR_SCHEMA, list(enumerate(make_clustered_vectors(8_000).tolist()))
    )
    index = build_index(vectors, sample_rows=2_000)
    assert (
        index[12].sizes.sum() == 8_000
        and index[12].router.probes <= index[12].router.partitions / 4
    )
    assert measure_recall(index, vectors.filter("vec_id % 50 = 0")) >= 0.9


def test_two_level_routing_supports_more_partitions_than_a_single_sample(spark):
    vectors = make_df(
        spark, VECTOR_SCHEMA, list(enumerate(make_clustered_vectors(40_000).tolist()))
    )
    index = build_index(vectors, sample_rows=1_024, partitions=2_048)
    subindex = index[12]
    assert subindex.sizes.sum() == 40_000 and np.count_nonzero(subindex.sizes) > 512
    assert subindex.router.probes <= subindex.router.partitions / 8
    assert measure_recall(index, vectors.filter("vec_id % 400 = 0")) >= 0.9


def test_probing_all_partitions_is_exact_with_duplicates_across_tiles(
    spark, many_tasks
):
    points = make_clustered_vectors(600) + 1_000
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = make_df(spark, VECTOR_SCHEMA, rows)
    index = build_index(vectors)
    neighbours_df = search(
        index,
        vectors.filter("vec_id % 10 = 0"),
        probes=index[12].router.partitions,
        tile_rows=40,
    )
    assert np.array(values(neighbours_df)) == pytest.approx(
        np.array(brute_force_neighbours(rows, range(0, 600, 10))), rel=1e-12
    )


def test_queries_only_match_vectors_of_the_same_dimension(spark):
    points = make_clustered_vectors(60).tolist()
    high_dim_rows = list(enumerate(points[:35]))
    low_dim_rows = [(35 + i, point[:4]) for i, point in enumerate(points[35:])]
    vectors = make_df(spark, VECTOR_SCHEMA, high_dim_rows + low_dim_rows)
    actual = values(search(build_index(vectors), vectors.filter("vec_id % 20 = 0")))
    assert np.array(actual) == pytest.approx(
        np.array(
            brute_force_neighbours(high_dim_rows, [0, 20])
            + brute_force_neighbours(low_dim_rows, [40])
        ),
        rel=1e-12,
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [9.0, 9.0]),
    ]
    edge_case_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [-INFINITY, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors = with_conflicting_columns(
        make_df(
            spark,
            VECTOR_SCHEMA,
            [
                *valid_rows,
                *enumerate(edge_case_embeddings, start=10),
                (None, [1.0, 0.0]),
            ],
        )
    )
    queries = vectors.filter("vec_id IS NULL OR vec_id = 1 OR vec_id >= 10")
    assert values(search(build_index(vectors), queries)) == [
        (1, 1, 0, 0.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 2.0),
    ]
    for subset_df in (vectors.limit(0), vectors.filter("vec_id = 1")):
        assert search(build_index(subset_df), queries).collect() == []


def test_job_reaches_target_recall_with_exact_distances(spark, large_dir):
    rows = values(
        jobs.read_table(spark, large_dir, "embeddings"), "vec_id", "embedding"
    )
    ground_truth = {
        (query_id, neighbour_id): distance
        for query_id, _, neighbour_id, distance in brute_force_neighbours(
            rows, [i for i, _ in rows if i % 100 == 0]
        )
    }
    result = values(jobs.find_nearest_neighbours(spark, large_dir))
    hits = {
        (query_id, neighbour_id): distance
        for query_id, _, neighbour_id, distance in result
        if (query_id, neighbour_id) in ground_truth
    }
    assert len(result) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert hits == pytest.approx({pair: ground_truth[pair] for pair in hits}, rel=1e-12)
