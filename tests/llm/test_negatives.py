"""Tests for hard-negative mining against a brute-force reference. All vectors are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from marketlake.llm import jobs
from marketlake.llm.negatives import MiningSettings, mine_hard_negatives
from tests.landing import INFINITY, NAN, make_df, values

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_negatives(
    rows: list[tuple], anchor_stride: int, settings: MiningSettings
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(settings.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    (min_percent, max_percent), triplets = settings.window, []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (
                max(
                    -(2**63),
                    min(sum(x * y for x, y in zip(anchor, candidate)), 2**63 - 1),
                ),
                vec_id,
                label == anchor_label,
            )
            for vec_id, candidate, label in valid_rows
            if vec_id != anchor_id and len(candidate) == len(anchor)
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [row for row in scored if row[2]][
            : settings.positives
        ]:
            in_window = [
                row
                for row in scored
                if not row[2]
                and min_percent * positive_score
                <= 100 * row[0]
                <= max_percent * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                in_window[: settings.negatives], start=1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triplets)


def collect_hard_negatives(
    spark, rows: list[tuple], anchor_stride: int, settings: MiningSettings
) -> list[tuple]:
    conflicting_columns = {
        name: F.lit(name)
        for name in (
            "row",
            "length",
            "score",
            "slot",
            "anchor",
            "best",
            "rank",
            "odd.name",
        )
    }
    vectors = (
        make_df(spark, VECTOR_SCHEMA, rows)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    return values(
        mine_hard_negatives(
            vectors, vectors.filter(F.col("vec_id") % anchor_stride == 0), settings
        )
    )


def test_job_matches_brute_force_on_sample_embeddings(spark, large_dir):
    rows = [
        tuple(row) for row in jobs.read_table(spark, large_dir, "embeddings").collect()
    ]
    assert (
        values(jobs.mine_negatives(spark, large_dir))
        == brute_force_negatives(rows, 100, MiningSettings())
        != []
    )


def test_overlapping_score_windows_are_inclusive_and_share_negatives(spark):
    rows = [(0, [1.0], "a"), (1, [100.0], "a"), (2, [50.0], "a"), (3, [-10.0], "a")]
    rows += [
        (100 + score, [float(score)], "b")
        for score in (91, 90, 46, 45, 30, 29, 15, 14, -5)
    ]
    assert [
        (row[1], row[2], row[5])
        for row in collect_hard_negatives(spark, rows, 1_000, MiningSettings(scale=1))
    ] == [
        (1, 1, 90),
        (1, 2, 46),
        (1, 3, 45),
        (1, 4, 30),
        (2, 1, 45),
        (2, 2, 30),
        (2, 3, 29),
        (2, 4, 15),
    ]


@pytest.mark.parametrize(
    "settings",
    [MiningSettings(scale=3, tile_rows=40), MiningSettings(9, 2, (0, 100), 50, 25)],
)
def test_handles_ties_label_skew_and_duplicates_across_tiles(
    spark, many_tasks, settings
):
    rng = random.Random(1)
    labels = ["hot"] * 30 + [f"rare {i}" for i in range(40)]
    rows = [
        (
            vec_id,
            [0.5] * 3 if vec_id % 3 == 1 else [rng.uniform(-1, 1) for _ in range(3)],
            rng.choice(labels),
        )
        for vec_id in range(-50, 250)
    ]
    assert (
        collect_hard_negatives(spark, rows, 5, settings)
        == brute_force_negatives(rows, 5, settings)
        != []
    )


def test_handles_edge_case_rows_mixed_dimensions_and_score_overflow(spark):
    rng = random.Random(2)
    rows = [
        (n, [rng.uniform(-1, 1) for _ in range(2 + n % 3)], rng.choice("ab"))
        for n in range(60)
    ]
    rows += [
        rows[2],
        rows[3],
        (4, [1.0, 1.0], "b"),
        (None, [1.0, 1.0], "a"),
        (60, None, "a"),
        (62, [1.0, 1.0], None),
    ]
    rows += [
        (64, [NAN, 1.0], "a"),
        (66, [None, 1.0], "b"),
        (68, [-INFINITY, 1.0], "b"),
        (70, [0.0, 0.0], "a"),
    ]
    rows += [(72, [], "a"), (73, [], "a"), (74, [], "b"), (76, [1.0, 1.0], "alone")]
    labels_by_magnitude = {
        4e6 + 0.3: "a",
        5e6 + 0.7: "b",
        9e6 + 0.1: "a",
        1e30: "a",
        3e6: "b",
    }
    rows += [
        (80 + n, [magnitude, 1.0], label)
        for n, (magnitude, label) in enumerate(labels_by_magnitude.items())
    ]
    expected = brute_force_negatives(rows, 2, MiningSettings())
    assert {0, 2, 4, 70, 72, 80} <= {row[0] for row in expected} and max(
        row[5] for row in expected
    ) > 2**53
    assert collect_hard_negatives(spark, rows, 2, MiningSettings()) == expected
    assert collect_hard_negatives(spark, [], 2, MiningSettings()) == []


@pytest.mark.parametrize(
    "options", [{"negatives": 0}, {"window": (90, 30)}, {"window": (0, 101)}]
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        MiningSettings(**options)
