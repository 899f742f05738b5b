"""Approximate metrics for logs so large that shuffling even one row per user is too expensive.

Sketches are compact, mergeable summaries, so they are shuffled instead of rows. With the default
precision, a distinct count has a standard error below 1%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.rates import zero_if_null
from staylens.operators.cohorts import OFFSET_COLUMN, build_retention_triangle
from staylens.operators.engagement import (
    AsOf,
    filter_engagement_events,
    last_day,
    monthly_activity,
    filter_as_of,
)
from staylens.operators.sessions import pauses
from staylens.operators.shaping import calendar_window, fill_calendar_gaps
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Base-2 logarithm of the number of buckets in a sketch.
SKETCH_PRECISION = 15
GRAINS = ("week", "month", "quarter", "year")


def approx_rolling_active_users(
    events: DataFrame,
    windows: Sequence[int] = (1, 7, 30, 90),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Estimate distinct users in each day's trailing windows from daily HyperLogLog (HLL) sketches.

    Sketch unions do not double count overlap, so each window is built from a few lagged sketches
    of the next shorter window instead of from all of its daily sketches.
    """
    daily = filter_engagement_events(events, vocabulary).groupBy("activity_date")
    daily = daily.agg(F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("last_1"))
    series = fill_calendar_gaps(daily, "activity_date")
    date_window = calendar_window("activity_date")
    window_sizes = sorted({1, *windows})
    for prev_size, size in zip(window_sizes, window_sizes[1:]):
        lags = {*range(0, size - prev_size, prev_size), size - prev_size}
        lagged_sketches = F.array(
            *[F.lag(f"last_{prev_size}", lag).over(date_window) for lag in lags]
        )
        series = series.withColumn("parts", lagged_sketches).withColumn(
            f"last_{size}", _union_sketches("parts")
        )

    def estimate_users(window_days: int) -> Column:
        user_count = zero_if_null(F.hll_sketch_estimate(f"last_{window_days}"))
        return F.struct(
            F.lit(window_days).alias("window_days"), user_count.alias("estimated_users")
        )

    return series.select(
        "activity_date", F.inline(F.array(*map(estimate_users, windows)))
    )


def _union_sketches(sketches_column: str) -> Column:
    def merge(acc: Column, sketch: Column) -> Column:
        return F.coalesce(F.hll_union(acc, sketch), acc, sketch)

    return F.aggregate(sketches_column, F.lit(None).cast("binary"), merge)


def daily_segment_sketches(
    users: DataFrame,
    events: DataFrame,
    by: str = "channel",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build a fixed-size HLL sketch of active users and an exact event count per day and segment."""
    user_days = (
        filter_engagement_events(events, vocabulary)
        .groupBy("user_id", "activity_date")
        .count()
    )
    return (
        user_days.join(users, "user_id")
        .groupBy("activity_date", by)
        .agg(
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users_sketch"),
            F.sum("count").alias("engagement_events"),
        )
    )


def roll_up_sketches(
    sketches: DataFrame, by: str = "channel", grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Roll up `daily_segment_sketches` to active user estimates and event counts per calendar period."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("activity_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", by)
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias(
                "estimated_users"
            ),
            F.sum("engagement_events").alias("engagement_events"),
        )
    )


def approx_month_overlap(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Estimate the active user overlap between each month and every later month with theta sketches.

    Only monthly sketches are intersected, so that step's cost depends only on the number of months.
    """
    monthly = filter_engagement_events(events, vocabulary).groupBy("activity_month")
    monthly = materialize(
        monthly.agg(F.theta_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"))
    )
    later_months_window = calendar_window("base_month").rowsBetween(
        1, Window.unboundedFollowing
    )
    month_pairs = (
        monthly.select(F.col("activity_month").alias("base_month"))
        .withColumn(
            "later_months", F.collect_list("base_month").over(later_months_window)
        )
        .select("base_month", F.explode("later_months").alias("later_month"))
    )
    base_sketches = month_pairs.join(monthly.toDF("base_month", "base"), "base_month")
    base_users = F.theta_sketch_estimate("base")
    shared_users = F.theta_sketch_estimate(F.theta_intersection("base", "later"))
    return base_sketches.join(
        monthly.toDF("later_month", "later"), "later_month"
    ).select(
        "base_month",
        "later_month",
        base_users.alias("base_users"),
        F.least(shared_users, base_users).alias("shared_users"),
    )


def approx_return_gap_quantiles(
    users: DataFrame,
    events: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 99),
    by: str = "plan",
    accuracy: int = 2000,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Estimate percentiles of time between visits per segment, with rank error at most 1/`accuracy`."""
    quantiles = F.percentile_approx(
        "pause_seconds", [p / 100 for p in percentiles], accuracy
    )
    summary = (
        pauses(events, vocabulary=vocabulary)
        .join(users, "user_id")
        .groupBy(by)
        .agg(F.count("*").alias("pauses"), quantiles.alias("quantiles"))
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    exploded = summary.select(
        "*", F.explode(percentile_map).alias("percentile", "pause_seconds")
    )
    return exploded.select(by, "percentile", "pauses", "pause_seconds")


def approx_heavy_users(
    events: DataFrame,
    min_share: float = 0.002,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Find heavy hitters: every account with at least `min_share` of a month's engagement events.

    Accounts with less than half of `min_share` are never returned. A frequent-items sketch with N
    counters has an error of at most 3.5/N of the month's events. The sketch is sized to keep that
    error within an eighth of `min_share`, and the threshold is three quarters of `min_share`.
    """
    threshold = 0.75 * min_share
    top_k = F.lit(round(2 / min_share))
    max_items_tracked = F.lit(round(28 / min_share))
    monthly_top_users = (
        filter_engagement_events(events, vocabulary)
        .groupBy("activity_month")
        .agg(
            F.call_function(
                "approx_top_k", F.col("user_id"), top_k, max_items_tracked
            ).alias("top"),
            F.count("*").alias("month_events"),
        )
    )
    candidates = monthly_top_users.select(
        "activity_month",
        F.inline("top").alias("user_id", "estimated_events"),
        "month_events",
    )
    return candidates.filter(
        F.col("estimated_events") >= threshold * F.col("month_events")
    )


def in_user_sample(fraction: float, seed: int) -> Column:
    """Check sample membership by hashing `user_id` and `seed`, so it is consistent across tables."""
    normalized_hash = F.xxhash64("user_id", F.lit(seed)) / 2.0**64 + 0.5
    return normalized_hash <= fraction


def sampled_retention_curve(
    users: DataFrame,
    events: DataFrame,
    fraction: float = 0.1,
    seed: int = 1,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Estimate the pooled retention curve from the full history of a deterministic user sample.

    Both inputs are sampled at scan time, so rows of unsampled users are never shuffled.
    """
    is_sampled = in_user_sample(fraction, seed)
    activity = monthly_activity(
        filter_as_of(events, as_of).filter(is_sampled), vocabulary
    )
    flagged_users = users.withColumn("is_sampled", is_sampled)
    triangle = build_retention_triangle(
        flagged_users, activity, last_day(events, as_of), ["is_sampled"]
    )
    sample_size = zero_if_null(
        F.sum(F.when(F.col("is_sampled"), F.col("cohort_users")))
    )
    return triangle.groupBy(OFFSET_COLUMN).agg(
        sample_size.alias("sampled_users"),
        F.try_divide(F.sum("active_users"), sample_size).alias("estimated_retention"),
    )
