"""Retention comparisons by early user behaviour and acquisition channel.

These metrics are associations only. See `staylens.models.causal` for covariate-adjusted estimates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import month_start, months_apart
from staylens.functions.day_masks import count_active_days
from staylens.functions.rates import (
    DECIMAL_PLACES,
    zero_if_null,
    ratio,
    wilson_interval,
)
from staylens.operators.cohorts import OFFSET_COLUMN
from staylens.operators.engagement import (
    AsOf,
    build_day_masks,
    filter_engagement_events,
    is_active_month,
    last_day,
    aggregate_per_user,
    filter_as_of,
    user_months,
)
from staylens.operators.shaping import null_safe_join, build_report_grid
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

FIRST_WEEK = (0, 6)
SECOND_MONTH = (30, 59)


def engaged_in_month(offset: int) -> Column:
    """Aggregate a user's monthly rows to check if they engaged `offset` months after signup."""
    is_active_at_offset = is_active_month() & (
        months_apart("activity_month", "signup_date") == offset
    )
    return F.count_if(is_active_at_offset) > 0


def flagged_by_month(flag_column: str, offset: int) -> Column:
    """Aggregate a user's monthly rows to check if a flag was set by the end of month `offset`."""
    is_within_offset = months_apart("activity_month", "signup_date") <= offset
    return F.count_if(is_within_offset & (F.col(flag_column) == 1)) > 0


def count_active_days_after_signup(day_range: tuple[int, int]) -> Column:
    """Count a month's active days within an inclusive range of day offsets from `signup_date`."""
    start, end = day_range
    return count_active_days(
        F.date_add("signup_date", start), F.date_add("signup_date", end)
    )


def key_action_retention_lift(
    users: DataFrame,
    events: DataFrame,
    offsets: Sequence[int] = (1, 3, 6),
    within_days: int = 7,
    by: str = "plan",
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compare later retention between users with an early key action and all other users.

    Only complete months are compared.
    """

    def build_month_outcome(offset: int) -> Column:
        return F.struct(
            F.lit(offset).alias(OFFSET_COLUMN),
            engaged_in_month(offset).alias("retained"),
        )

    is_early = F.to_date("key_action_time") <= F.date_add("signup_date", within_days)
    user_metrics = aggregate_per_user(
        users.select("user_id", "signup_date", by),
        user_months(filter_as_of(events, as_of), vocabulary),
        activated=F.count_if(is_early) > 0,
        outcomes=F.array(*map(build_month_outcome, offsets)),
    )

    def compute_retention(in_group: Column) -> Column:
        return F.try_divide(
            F.count_if(in_group & F.col("retained")), F.count_if(in_group)
        )

    is_activated = F.col("activated")
    return (
        user_metrics.select(by, "signup_date", "activated", F.inline("outcomes"))
        .filter(
            months_apart(last_day(events, as_of), "signup_date") > F.col(OFFSET_COLUMN)
        )
        .groupBy(by, OFFSET_COLUMN)
        .agg(
            F.count_if(is_activated).alias("activated_users"),
            F.count_if(~is_activated).alias("other_users"),
            compute_retention(is_activated).alias("activated_retention"),
            compute_retention(~is_activated).alias("other_retention"),
        )
        .withColumn("lift", F.try_divide("activated_retention", "other_retention"))
    )


def _first_week_features(
    users: DataFrame, events: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Expand `users` to one row per feature used in their first week, with days used in `days`."""
    months = F.array(
        *[month_start(F.date_add("signup_date", day)) for day in FIRST_WEEK]
    )
    user_months = users.withColumn(
        "activity_month", F.explode(F.array_distinct(months))
    )
    feature_events = filter_engagement_events(events, vocabulary).filter(
        F.col("feature").isNotNull()
    )
    return (
        build_day_masks(feature_events, "feature")
        .join(user_months, ["user_id", "activity_month"])
        .withColumn("days", count_active_days_after_signup(FIRST_WEEK))
        .filter(F.col("days") > 0)
        .groupBy(*users.columns, "feature")
        .agg(F.sum("days").alias("days"))
    )


def early_feature_retention(
    users: DataFrame,
    events: DataFrame,
    day_thresholds: Sequence[int] = (1, 2, 3),
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute second-month retention by feature and minimum days of use in the first week."""
    is_eligible = F.datediff(last_day(events, as_of), "signup_date") >= SECOND_MONTH[1]
    eligible_users = materialize(
        aggregate_per_user(
            users.filter(is_eligible).select("user_id", "signup_date"),
            build_day_masks(filter_engagement_events(events, vocabulary)),
            retained=zero_if_null(F.sum(count_active_days_after_signup(SECOND_MONTH)))
            > 0,
        )
    )
    adopter_counts = (
        _first_week_features(eligible_users, events, vocabulary)
        .withColumn("min_days", F.explode(F.lit(list(day_thresholds))))
        .filter(F.col("days") >= F.col("min_days"))
        .groupBy("feature", "min_days")
        .agg(F.count("*").alias("adopters"), F.count_if("retained").alias("stayed"))
    )
    total_users = eligible_users.select(F.count("*")).scalar()
    total_retained = eligible_users.select(F.count_if("retained")).scalar()
    non_adopter_retention = ratio(
        total_retained - F.col("stayed"), total_users - F.col("adopters")
    )
    return adopter_counts.select(
        "feature",
        "min_days",
        "adopters",
        ratio("stayed", "adopters").alias("adopter_retention"),
        non_adopter_retention.alias("other_retention"),
    )


def referral_behavior_gap(
    users: DataFrame,
    events: DataFrame,
    benchmark: str = "Referral",
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compare each channel's first-week feature adoption with that of the `benchmark` channel.

    The report has one row per non-benchmark channel and feature used in the benchmark channel.
    The grid is built last, from the aggregated counts, so it is never larger than the report.
    """
    is_eligible = F.datediff(last_day(events, as_of), "signup_date") >= FIRST_WEEK[1]
    eligible_users = users.filter(is_eligible).select(
        "user_id", "signup_date", "channel"
    )
    adopter_counts = (
        _first_week_features(eligible_users, events, vocabulary)
        .groupBy("channel", "feature")
        .count()
    )
    channel_sizes = eligible_users.groupBy("channel").count()
    counts = materialize(
        adopter_counts.unionByName(channel_sizes, allowMissingColumns=True)
    )

    is_total = F.col("feature").isNull()
    is_benchmark = F.col("channel").eqNullSafe(benchmark)
    benchmark_size = (
        counts.filter(is_total & is_benchmark).select(F.sum("count")).scalar()
    )
    features = counts.filter(~is_total & is_benchmark).select(
        "feature", (F.col("count") / benchmark_size).alias("referral_share")
    )
    channels = counts.filter(is_total & ~is_benchmark).select(
        "channel", F.col("count").alias("size")
    )
    joined = null_safe_join(
        build_report_grid(channels, features), counts, ["channel", "feature"], "left"
    )
    share = zero_if_null("count") / F.col("size")
    return joined.select(
        "channel",
        "feature",
        share.alias("channel_share"),
        "referral_share",
        (share / F.col("referral_share")).alias("relative_use"),
    )


def channel_scorecard(
    users: DataFrame,
    events: DataFrame,
    by: str = "channel",
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute activation with a 95% Wilson interval, month-1 retention and churn per channel."""
    user_metrics = aggregate_per_user(
        users.select("user_id", "signup_date", by),
        user_months(filter_as_of(events, as_of), vocabulary),
        activated=F.max("first_key_action") == 1,
        has_churned=F.max("churned") == 1,
        retained=engaged_in_month(1),
    ).withColumn(
        "is_observed", months_apart(last_day(events, as_of), "signup_date") > 1
    )
    user_count = F.count("*")
    activated_count = F.count_if("activated")
    lower_bound, upper_bound = wilson_interval(activated_count, user_count)
    retained_count = F.count_if(F.col("is_observed") & F.col("retained"))
    return user_metrics.groupBy(by).agg(
        user_count.alias("users"),
        ratio(activated_count, user_count).alias("key_action_rate"),
        F.round(lower_bound, DECIMAL_PLACES).alias("key_action_low"),
        F.round(upper_bound, DECIMAL_PLACES).alias("key_action_high"),
        ratio(retained_count, F.count_if("is_observed")).alias("month_1_retention"),
        ratio(F.count_if("has_churned"), user_count).alias("churned_share"),
    )
