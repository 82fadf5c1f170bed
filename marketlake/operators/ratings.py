"""Monthly counts of analyst recommendations."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import with_column_evaluated_once
from marketlake.functions.times import period_to_month
from marketlake.operators.feeds import ValidationResult, split_valid_rows
from marketlake.operators.merge import ARRIVAL_ORDER, upsert

# Ordered from best to worst. A rating's weight in the consensus score is its 1-based position.
RATINGS = ("strong_buy", "buy", "hold", "sell", "strong_sell")
RATING_KEY = ("symbol", "month")


def resolve_rating_months(feed: DataFrame) -> ValidationResult:
    """Resolve each row's relative period to a calendar `month`, rejecting periods that cannot be parsed."""
    resolved = with_column_evaluated_once(
        feed, "month", period_to_month("period", "fetched_at")
    )
    return split_valid_rows(
        resolved, feed, F.col("month").isNotNull(), "unreadable period"
    )


def clean_rating_feed(feed: DataFrame) -> ValidationResult:
    """Apply `resolve_rating_months` and project the accepted rows to the stored schema."""
    accepted, rejected = resolve_rating_months(feed)
    return ValidationResult(
        accepted.select(*RATING_KEY, *RATINGS, *ARRIVAL_ORDER), rejected
    )


def upsert_recommendations(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the latest counts for each symbol and month, retaining months that are no longer fetched."""
    return upsert(stored, incoming, RATING_KEY)


def compute_consensus(monthly_ratings: DataFrame) -> DataFrame:
    """Score each month from 1 (strong buy) to 5 (strong sell) and compare it with the previous calendar month."""
    counts = [F.greatest(F.col(name).cast("bigint"), F.lit(0)) for name in RATINGS]
    weighted_sum = reduce(
        add, (weight * count for weight, count in enumerate(counts, start=1))
    )
    totals = monthly_ratings.select(
        *RATING_KEY, reduce(add, counts).alias("analysts"), weighted_sum.alias("points")
    )
    scored = totals.withColumn("score", F.try_divide("points", "analysts"))

    month_window = Window.partitionBy("symbol").orderBy("month")
    previous_row = F.lag(F.struct("month", "analysts", "points", "score")).over(
        month_window
    )
    is_consecutive = F.add_months(previous_row["month"], 1) == F.col("month")
    with_previous = scored.withColumn("before", F.when(is_consecutive, previous_row))

    # Cross-multiply to compare the two scores exactly, avoiding floating-point error.
    current_scaled = F.col("points").cast("decimal(18)") * F.col(
        "before.analysts"
    ).cast("decimal(18)")
    previous_scaled = F.col("before.points").cast("decimal(18)") * F.col(
        "analysts"
    ).cast("decimal(18)")
    rating_change = (
        F.when(current_scaled < previous_scaled, "upgrade")
        .when(current_scaled > previous_scaled, "downgrade")
        .otherwise("unchanged")
    )
    has_both_scores = F.col("score").isNotNull() & F.col("before.score").isNotNull()
    return with_previous.select(
        *RATING_KEY,
        "analysts",
        "score",
        F.col("before.score").alias("previous_score"),
        F.when(has_both_scores, rating_change).alias("move"),
    )
