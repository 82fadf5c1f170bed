"""Spark ML models trained on data pooled across all symbols."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_positive
from marketlake.functions.windows import date_ordered_window
from marketlake.operators.returns import compute_daily_returns
from marketlake.session import checkpoint

# Minimum number of historical bars required to forecast or profile a symbol.
WARM_UP_BARS = 20

# Added to the range to avoid log(0), since a day without trades has a range of zero.
_RANGE_FLOOR = 0.002

# Predicted probabilities are clipped to stay at least this far from 0 and 1.
_MIN_UNCERTAINTY = 1e-6

# Size of the hashed term-frequency vector. Most buckets are empty, so smoothing is kept small.
_NUM_HASH_BUCKETS = 1 << 16
_SMOOTHING = 0.05


def _lookback_window(num_bars: int) -> WindowSpec:
    """Return a window over a symbol's preceding bars, excluding the current one to avoid target leakage."""
    return date_ordered_window().rowsBetween(-num_bars, -1)


def forecast_ranges(daily_bars: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the daily log high-low range from `cutoff` onward, training on earlier dates.

    The model regresses on the mean range of the previous day, week, month and quarter (Corsi, 2009).
    It is fitted in log space, where least squares approximates the median and is robust to bad ticks.
    """
    is_valid_bar = (
        is_positive("low") & is_positive("high") & (F.col("high") >= F.col("low"))
    )
    rolling_means = [
        F.avg("label").over(_lookback_window(num_bars)) for num_bars in (1, 5, 20, 60)
    ]
    samples = checkpoint(
        daily_bars.filter(is_valid_bar)
        .select(
            "symbol",
            "bar_date",
            F.log(F.col("high") / F.col("low")).alias("actual_range"),
        )
        .withColumn("label", F.log(F.col("actual_range") + _RANGE_FLOOR))
        .withColumns(
            {
                "previous_range": F.lag("actual_range").over(date_ordered_window()),
                "position": F.row_number().over(date_ordered_window()),
                "features": F.array(*rolling_means),
            }
        )
        .filter(F.col("position") > WARM_UP_BARS)
    ).withColumn("features", array_to_vector("features"))
    train_df = samples.filter(F.col("bar_date") < cutoff)
    test_df = samples.filter(F.col("bar_date") >= cutoff)
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", vector_to_array("features")[2])
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-6)
            .fit(train_df)
            .transform(test_df)
        )
    forecast = F.greatest(F.exp("prediction") - _RANGE_FLOOR, F.lit(0.0))
    return predictions.select(
        "symbol",
        "bar_date",
        "actual_range",
        "previous_range",
        forecast.alias("predicted_range"),
    )


def predict_moves(daily_bars: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each price from `cutoff` onward is higher than the previous one.

    A logistic regression is trained on earlier dates. Its features are lagged returns and the
    symbol's recent share of up days and flat days.
    """
    daily_return = F.col("daily_return")
    # Normalize by the symbol's recent mean absolute return, then apply tanh to limit the impact of bad ticks.
    scaled_return = F.tanh(
        F.try_divide(
            daily_return,
            F.avg(F.least(F.abs(daily_return), F.lit(0.2))).over(_lookback_window(20)),
        )
        / 2
    )
    features = [
        F.lag(F.signum(daily_return)).over(date_ordered_window()),
        F.lag("surprise").over(date_ordered_window()),
        F.lag("surprise", 2).over(date_ordered_window()),
        F.lag("flat").over(date_ordered_window()),
        F.avg("flat").over(_lookback_window(20)),
        F.avg("label").over(_lookback_window(20)),
    ]
    went_up = F.col("price") > F.lag("price").over(date_ordered_window())
    samples = checkpoint(
        compute_daily_returns(daily_bars)
        .withColumns(
            {
                "label": went_up.cast("double"),
                "flat": (daily_return == 0).cast("double"),
                "surprise": F.coalesce(scaled_return, F.lit(0.0)),
                "position": F.row_number().over(date_ordered_window()),
            }
        )
        .withColumn("features", F.array(*features))
        .filter(F.col("position") > WARM_UP_BARS + 1)
        .select("symbol", "bar_date", "label", "features")
    ).withColumn("features", array_to_vector("features"))
    train_df = samples.filter(F.col("bar_date") < cutoff)
    test_df = samples.filter(F.col("bar_date") >= cutoff)
    if train_df.isEmpty():
        predictions, probability = test_df, F.lit(0.5)
    else:
        model = LogisticRegression(
            family="binomial", regParam=1e-3, maxIter=20, tol=1e-5
        ).fit(train_df)
        predictions = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_UNCERTAINTY)), F.lit(1 - _MIN_UNCERTAINTY)
    )
    return predictions.select(
        "symbol",
        "bar_date",
        (F.col("label") == 1).alias("went_up"),
        clipped.alias("probability_up"),
    )


def predict_sectors(companies: DataFrame) -> DataFrame:
    """Predict each company's sector from its `description` text.

    The model is complement naive Bayes (Rennie et al., 2003), which is robust to class imbalance.
    A quarter of the labelled symbols, selected by hash, is held out as the `test` split for evaluation.
    """
    split = (
        F.when(F.coalesce("sector", F.lit("")) == "", "unlabeled")
        .when(F.md5("symbol") < "4", "test")
        .otherwise("train")
    )
    tokens = F.split(F.lower("description"), r"(?U)\W+")
    tokenized = checkpoint(
        companies.select(
            "symbol", split.alias("split"), "sector", tokens.alias("words")
        )
    )
    train_df = tokenized.filter(F.col("split") == "train")
    if train_df.isEmpty():
        predictions = tokenized
        predicted_sector = F.lit(None).cast("string")
    else:
        label_indexer = StringIndexer(inputCol="sector", outputCol="label").fit(
            train_df
        )
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASH_BUCKETS
        )
        train_features = hashing_tf.transform(label_indexer.transform(train_df))
        model = NaiveBayes(modelType="complement", smoothing=_SMOOTHING).fit(
            train_features
        )
        predictions = model.transform(hashing_tf.transform(tokenized))
        predicted_sector = F.lit(list(label_indexer.labels))[
            F.col("prediction").cast("int")
        ]
    return predictions.select(
        "symbol", "split", "sector", predicted_sector.alias("predicted_sector")
    )


def compute_trading_profiles(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's median absolute daily return and the logs of its median price and volume."""
    return (
        compute_daily_returns(daily_bars)
        .groupBy("symbol")
        .agg(
            F.count("daily_return").alias("returns"),
            F.median(F.abs("daily_return")).alias("typical_move"),
            F.log(F.median("price")).alias("log_price"),
            F.log1p(F.median(F.greatest("volume", F.lit(0)))).alias("log_volume"),
        )
        .filter(F.col("returns") >= WARM_UP_BARS)
        .drop("returns")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `cluster` id by running k-means on all columns except `symbol`, scaled to unit variance."""
    feature_columns = profiles.drop("symbol").columns
    assembled = checkpoint(profiles).withColumn(
        "traits", array_to_vector(F.array(*feature_columns))
    )
    if len(assembled.select(*feature_columns).distinct().take(2)) < 2:
        return profiles.withColumn("cluster", F.lit(0))
    scaled = (
        StandardScaler(inputCol="traits", outputCol="features")
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(
        k=num_clusters, maxIter=50, tol=1e-2, seed=0, predictionCol="cluster"
    ).fit(scaled)
    return model.transform(scaled).select(*profiles.columns, "cluster")
