"""Tests that check approximate aggregates against exact results and evaluate models on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.operators import models
from marketlake.plans import analytics, quality
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from tests.comparing import connect_duckdb
from tests.landing import FETCHED_AT, values

CUTOFF = date(2024, 1, 1)

USABLE_BARS_SQL = """
    SELECT *, lag(price) OVER series AS previous, row_number() OVER series AS position
    FROM (SELECT *, if(adj_close IS NULL OR isnan(adj_close), close, adj_close) AS price FROM daily_bars)
    WHERE isfinite(price) AND price > 0 AND isfinite(close) AND close > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_date)
"""


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT dataset, fetched_at::DATE AS night, count(*), count(DISTINCT (symbol, bar_time)), count(DISTINCT symbol)
        FROM bar_feed WHERE bar_time IS NOT NULL GROUP BY dataset, ROLLUP (night) ORDER BY ALL
    """)
    assert values(quality.approx_feed_redundancy(spark, data_dir)) == [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in exact.fetchall()
    ]


def test_approx_volume_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT exchange, hour(ts), list(volume ORDER BY volume)
        FROM (FROM minute_bars WHERE ts IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts))
        LEFT JOIN symbols USING (symbol) WHERE volume >= 0 GROUP BY ALL ORDER BY ALL
    """)
    estimated = values(quality.approx_volume_quantiles(spark, data_dir))
    for (*group_key, volumes), row in zip(exact.fetchall(), estimated, strict=True):
        size = len(volumes)
        assert row[:3] == (*group_key, size)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in [
                v
                for rank, v in enumerate(volumes, 1)
                if abs(rank - quantile * size) <= size / 1000 + 1
            ]


def test_range_forecast_beats_naive_baseline(spark, large_dir):
    forecast = (
        analytics.forecast_daily_range(spark, large_dir)
        .toPandas()
        .sort_values(["symbol", "bar_date"])
    )
    expected = connect_duckdb(large_dir).sql("""
        SELECT ln(high / low) AS actual, lag(ln(high / low)) OVER series FROM daily_bars
        WHERE isfinite(high) AND isfinite(low) AND low > 0 AND high >= low
        WINDOW series AS (PARTITION BY symbol ORDER BY bar_date)
        QUALIFY row_number() OVER series > 20 AND bar_date >= '2024-01-01' ORDER BY symbol, bar_date
    """)
    np.testing.assert_allclose(
        forecast[["actual_range", "previous_range"]], expected.fetchall(), atol=1e-12
    )
    assert (
        np.isfinite(forecast.predicted_range).all()
        and (forecast.predicted_range >= 0).all()
    )
    mae = (
        forecast[["predicted_range", "previous_range"]]
        .sub(forecast.actual_range, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_range <= 0.9 * mae.previous_range


def test_move_probabilities_beat_base_rate(spark, large_dir):
    predicted = (
        analytics.predict_next_move(spark, large_dir)
        .toPandas()
        .sort_values(["symbol", "bar_date"])
    )
    bars = (
        connect_duckdb(large_dir)
        .sql(f"FROM ({USABLE_BARS_SQL}) WHERE position > 1 ORDER BY symbol, bar_date")
        .df()
    )
    went_up = bars.price > bars.previous
    is_train = bars.bar_date < str(CUTOFF)
    assert list(predicted.went_up) == list(went_up[~is_train & (bars.position > 21)])
    assert predicted.probability_up.between(0, 1, inclusive="neither").all()

    def log_loss(probability) -> float:
        return -np.log(np.where(predicted.went_up, probability, 1 - probability)).mean()

    assert log_loss(predicted.probability_up) < log_loss(went_up[is_train].mean())


@pytest.mark.parametrize("model", [models.forecast_ranges, models.predict_moves])
def test_predictions_have_no_lookahead_bias(spark, awkward_dir, model):
    bars = Lake(spark, awkward_dir).read(tables.DAILY_BARS)
    shock_date = date(2024, 3, 1)
    bars = bars.withColumns({"low": F.lit(8.0), "high": F.col("close")})
    multiplier = F.when(F.col("bar_date") >= shock_date, 3).otherwise(1)
    perturbed = bars.withColumns(
        {name: F.col(name) * multiplier for name in ("close", "adj_close")}
    )
    perturbed = perturbed.withColumn(
        "high", F.when(F.col("high") >= 8, F.col("high") * multiplier)
    )

    def get_predictions(history) -> list[float]:
        return [
            row[-1]
            for row in values(
                model(history, CUTOFF).where(F.col("bar_date") <= shock_date)
            )
        ]

    original = get_predictions(bars)
    assert original and get_predictions(perturbed) == pytest.approx(original)


def test_sector_classifier_beats_majority_class_baseline(spark, large_dir):
    predicted = analytics.classify_sectors(spark, large_dir).toPandas()
    splits = connect_duckdb(large_dir).sql("""
        SELECT symbol, CASE WHEN coalesce(sector, '') = '' THEN 'unlabeled'
                            WHEN left(md5(symbol), 1) IN ('0', '1', '2', '3') THEN 'test' ELSE 'train' END
        FROM symbols SEMI JOIN (
            SELECT symbol, if(json_valid(payload), payload, NULL)::JSON -> 'longBusinessSummary' AS summary
            FROM info_feed WHERE json_type(summary) = 'VARCHAR' AND summary <> '""'
        ) USING (symbol) ORDER BY symbol
    """)
    assert (
        sorted(zip(predicted.symbol, predicted.split, strict=True)) == splits.fetchall()
    )
    assert set(predicted.predicted_sector) <= set(
        predicted.sector[predicted.split == "train"]
    )
    held_out = predicted[predicted.split == "test"]
    accuracy = (held_out.sector == held_out.predicted_sector).mean()
    assert accuracy >= held_out.sector.value_counts(normalize=True).max() + 0.2


@pytest.mark.parametrize(("sector", "expected"), [(None, None), ("Energy", "Energy")])
def test_sector_classifier_handles_minimal_training_data(landing, sector, expected):
    payload = '{"longBusinessSummary": "..."}'
    landing.add(tables.SYMBOLS, [{"symbol": "A", "sector": sector}])
    landing.add(
        tables.INFO_FEED,
        [{"batch_id": 1, "symbol": "A", "fetched_at": FETCHED_AT, "payload": payload}],
    )
    assert values(landing.run(analytics.classify_sectors), "predicted_sector") == [
        (expected,)
    ]


def test_clusters_have_low_within_cluster_variance(spark, data_dir):
    clustered = (
        analytics.cluster_symbols(spark, data_dir).toPandas().sort_values("symbol")
    )
    expected_features = connect_duckdb(data_dir).sql(f"""
        SELECT median(abs(price / previous - 1)), ln(median(price)), ln(1 + median(greatest(volume, 0)))
        FROM ({USABLE_BARS_SQL}) GROUP BY symbol HAVING count(previous) >= 20 ORDER BY symbol
    """)
    features = clustered[["typical_move", "log_price", "log_volume"]]
    np.testing.assert_allclose(features, expected_features.fetchall(), atol=1e-12)
    assert clustered.cluster.between(0, 7).all()

    non_constant = features.loc[:, features.nunique() > 1]
    scaled = (non_constant - non_constant.mean()) / non_constant.std()
    centroids = scaled.groupby(clustered.cluster).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        centroids.index[distances.argmin(axis=1)] == clustered.cluster
    ).mean() >= 0.95
    inertia = (
        (scaled.to_numpy() - centroids.loc[clustered.cluster].to_numpy()) ** 2
    ).sum()
    assert inertia <= 0.45 * (scaled.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    "first_month", [(2023, 12), (2024, 1)], ids=["learned", "nothing to learn from"]
)
def test_models_handle_single_symbol_with_constant_price(landing, first_month):
    days = [
        date(*month, day) for month in (first_month, (2024, 2)) for day in range(1, 26)
    ]
    bar = {"symbol": "A", "high": 5.0, "low": 5.0, "close": 5.0}
    landing.add(tables.DAILY_BARS, [bar | {"bar_date": day} for day in days])
    assert values(landing.run(analytics.cluster_symbols), "cluster") == [(0,)]
    assert max(
        values(landing.run(analytics.forecast_daily_range), "predicted_range")
    ) < (1e-6,)
    probabilities = values(landing.run(analytics.predict_next_move), "probability_up")
    assert (0,) < min(probabilities) <= max(probabilities) <= (0.5,)
