"""Tests for co-mention networks and correlations against brute-force pairwise implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pytest

from marketlake.operators import co_mentions
from marketlake.operators.co_mentions import compute_centrality, find_co_mention_groups
from marketlake.operators.components import connected_components
from marketlake.operators.correlation import find_most_correlated_peers
from marketlake.session import checkpoint
from tests.landing import make_df, values


@pytest.fixture(scope="module")
def links() -> list[tuple[str, str]]:
    """Return symbol-article links with three high-degree articles, one hot symbol and two isolated symbols."""
    rng = random.Random(3)
    symbols = [f"S{i:03d}" for i in range(150)]
    degrees = [50, 40, 30] + [rng.choice([1, 2, 3, 5]) for _ in range(150)]
    pairs = {
        (symbol, f"n{i}")
        for i, degree in enumerate(degrees)
        for symbol in rng.sample(symbols, degree)
    }
    pairs |= {("HOT", f"n{i}") for i in range(3, 45)} | {
        ("LONE", "only"),
        ("n1", "S001"),
    }
    return sorted(pairs)


def count_shared_articles(links: list[tuple[str, str]]) -> Counter:
    return Counter(
        (src, dst)
        for (src, src_article), (dst, dst_article) in permutations(links, 2)
        if src_article == dst_article
    )


def test_co_mention_groups_match_brute_force_merge(spark, links):
    groups = {symbol: {symbol} for symbol, _ in links}
    for (src, dst), count in count_shared_articles(links).items():
        if count >= 2:
            merged = groups[src] | groups[dst]
            groups |= dict.fromkeys(merged, merged)
    assert len({len(group) for group in groups.values()}) > 2
    actual_df = find_co_mention_groups(
        make_df(spark, "symbol string, id string", links)
    )
    assert values(actual_df) == [
        (symbol, min(group), len(group)) for symbol, group in groups.items()
    ]


def test_centrality_matches_dense_matrix_pagerank(spark, links):
    symbols = sorted({symbol for symbol, _ in links})
    shared_counts = count_shared_articles(links)
    weights = np.array(
        [[shared_counts[src, dst] for dst in symbols] for src in symbols], float
    )
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(len(symbols), 1 / len(symbols))
    for _ in range(7):
        scores = 0.15 / len(symbols) + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    actual = values(
        compute_centrality(
            make_df(spark, "symbol string, id string", links), steps=7, broad_articles=2
        )
    )
    assert [row[:2] for row in actual] == list(
        zip(symbols, (weights > 0).sum(axis=1), strict=True)
    )
    assert [row[2] for row in actual] == pytest.approx(scores, rel=1e-10)


def test_centrality_iterations_do_not_broadcast_scores(
    spark, links, monkeypatch, capsys
):
    def checkpoint_and_explain(df):
        checkpointed_df = checkpoint(df)
        if "score" in df.columns:
            df.explain()
        return checkpointed_df

    monkeypatch.setattr(co_mentions, "checkpoint", checkpoint_and_explain)
    compute_centrality(make_df(spark, "symbol string, id string", links), steps=5)
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_long_chain_forms_single_component(spark, many_tasks):
    nodes = random.Random(5).sample(range(300), 300)
    edges_df = make_df(
        spark,
        "one int, other int",
        [*zip(nodes, nodes[1:], strict=False), (900, 901), (950, 950)],
    )
    assert values(connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 300)),
        (901, 900),
    ]


@pytest.mark.parametrize("block_symbols", [2, 7, 256])
def test_peers_match_brute_force_correlation(spark, block_symbols):
    rng = np.random.default_rng(11)
    market_returns = rng.normal(size=90)
    series = {
        f"S{i:02d}": market_returns * rng.normal() + rng.normal(size=90)
        for i in range(20)
    }
    for returns in series.values():
        returns[rng.random(90) < rng.choice([0.0, 0.2])] = np.nan
    series |= {f"TWIN{i}": market_returns for i in range(7)}
    series["FLAT"] = np.full(90, 0.1)
    series["FLAT_WHERE_SHARED"] = np.r_[5.0, np.full(89, 0.1)]
    series["LATE"] = np.r_[np.nan, 1000 + market_returns[1:] / 1e4]
    series["SHORT"] = np.r_[market_returns[:59], np.full(31, np.nan)]

    expected = []
    for symbol, symbol_returns in sorted(series.items()):
        candidates = []
        for peer, peer_returns in series.items():
            overlap = ~np.isnan(symbol_returns + peer_returns)
            if (
                peer != symbol
                and overlap.sum() >= 60
                and np.ptp(symbol_returns[overlap])
                and np.ptp(peer_returns[overlap])
            ):
                candidates.append(
                    (
                        -round(
                            np.corrcoef(symbol_returns[overlap], peer_returns[overlap])[
                                0, 1
                            ],
                            12,
                        ),
                        peer,
                        overlap.sum(),
                    )
                )
        top_peers = enumerate(sorted(candidates)[:5], start=1)
        expected += [
            (symbol, rank, peer, days, pytest.approx(-score, abs=1e-10))
            for rank, (score, peer, days) in top_peers
        ]

    rows = [
        (
            symbol,
            date(2023, 1, 1) + timedelta(days=day),
            None if np.isnan(value) else value,
        )
        for symbol, returns in series.items()
        for day, value in enumerate(returns)
    ]
    actual_df = find_most_correlated_peers(
        make_df(spark, "symbol string, bar_date date, daily_return double", rows),
        make_df(
            spark,
            "symbol string, industry string",
            [(symbol, "Oil") for symbol in series],
        ),
        count=5,
        min_days=60,
        block_symbols=block_symbols,
    )
    assert (
        values(actual_df, "symbol", "peer_rank", "peer", "shared_days", "correlation")
        == expected
    )
