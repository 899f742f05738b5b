"""Product usage metrics: activity frequency, streaks and feature adoption."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import months_apart
from staylens.functions.day_masks import first_day_in_mask
from staylens.functions.rates import zero_if_null, ratio
from staylens.operators.engagement import (
    AsOf,
    build_day_masks,
    filter_engagement_events,
    last_day,
    monthly_activity,
    aggregate_per_user,
    filter_as_of,
    get_user_active_days,
    user_months,
)
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def power_user_curve(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count the users active on exactly N days and on at least N days in each month."""
    histogram = (
        build_day_masks(filter_engagement_events(events, vocabulary))
        .groupBy("activity_month", F.bit_count("day_mask").alias("active_days"))
        .agg(F.count("*").alias("users"))
    )
    month_window = Window.partitionBy("activity_month")
    cumulative_users = F.sum("users").over(month_window.orderBy(F.desc("active_days")))
    return histogram.withColumn("users_at_least", cumulative_users).withColumn(
        "share_at_least", ratio("users_at_least", F.sum("users").over(month_window))
    )


def activity_streaks(
    events: DataFrame, as_of: AsOf = None, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Summarize each engaged user's streaks of consecutive active days: count, longest and current."""
    user_window = Window.partitionBy("user_id").orderBy("activity_date")
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its ID.
    streak_id = F.unix_date("activity_date") - F.row_number().over(user_window)
    streaks = (
        get_user_active_days(filter_as_of(events, as_of), vocabulary)
        .withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(
            F.min("activity_date").alias("start"),
            F.max("activity_date").alias("end"),
            F.count("*").cast("int").alias("length"),
        )
        .withColumn("is_current", F.col("end") == last_day(events, as_of))
    )
    return streaks.groupBy("user_id").agg(
        F.count("*").alias("streaks"),
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias(
            "longest_streak_start"
        ),
        F.max(F.when(F.col("is_current"), F.col("length")).otherwise(0)).alias(
            "current_streak"
        ),
    )


def feature_adoption(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return total, first-time and retained users per feature and month, with the share of MAU."""
    user_feature_window = Window.partitionBy("user_id", "feature").orderBy(
        "activity_month"
    )
    months_since_last_use = months_apart(
        "activity_month", F.lag("activity_month").over(user_feature_window)
    )
    feature_counts = (
        filter_engagement_events(events, vocabulary)
        .filter(F.col("feature").isNotNull())
        .select("user_id", "feature", "activity_month")
        .distinct()
        .withColumn("absence", months_since_last_use)
        .groupBy("activity_month", "feature")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("absence").isNull()).alias("first_time_users"),
            F.count_if(F.col("absence") == 1).alias("retained_users"),
        )
    )
    mau = monthly_activity(events, vocabulary).groupBy("activity_month").count()
    joined = feature_counts.join(mau, "activity_month")
    return joined.withColumn("adoption_rate", ratio("users", "count")).drop("count")


def favourite_features(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the feature each user engaged with on the most days, breaking ties by name."""
    feature_events = filter_engagement_events(events, vocabulary).filter(
        F.col("feature").isNotNull()
    )
    feature_days = (
        build_day_masks(feature_events, "feature")
        .groupBy("user_id", "feature")
        .agg(F.sum(F.bit_count("day_mask")).alias("days"))
    )
    top_feature = F.min_by("feature", F.struct(-F.col("days"), "feature"))
    return feature_days.groupBy("user_id").agg(top_feature.alias("top_feature"))


def user_profiles(
    users: DataFrame,
    events: DataFrame,
    idle_days: int = 45,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return each registered user's first and last active date, active days, top feature and status.

    The status is the first match among churned (with no later activity), never_active, idle (for
    `idle_days` or more) and active.
    """
    events = filter_as_of(events, as_of)
    user_totals = aggregate_per_user(
        users.select("user_id"),
        user_months(events, vocabulary),
        first_active_date=F.min(first_day_in_mask(F.col("day_mask"))),
        active_days=zero_if_null(F.sum(F.bit_count("day_mask"))),
        last_active=F.max("last_active_time"),
        last_churned=F.max("last_churned_time"),
    )
    last_active_date = F.to_date("last_active")
    status = (
        F.when(
            F.col("last_churned") >= F.coalesce("last_active", "last_churned"),
            "churned",
        )
        .when(last_active_date.isNull(), "never_active")
        .when(
            F.datediff(last_day(events, as_of), last_active_date) >= idle_days, "idle"
        )
        .otherwise("active")
    )
    return user_totals.join(
        favourite_features(events, vocabulary), "user_id", "left"
    ).select(
        "user_id",
        "first_active_date",
        last_active_date.alias("last_active_date"),
        "active_days",
        "top_feature",
        status.alias("status"),
    )
