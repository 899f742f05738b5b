"""Churn, inactivity, survival and reactivation metrics.

Churn is counted from explicit churn events. The denominator is the active user count of the most
recent earlier month with engagement, however far back that is, so the churn rate can exceed 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import month_start
from staylens.functions.event_types import (
    min_event_time,
    has_event_type,
    is_event_type,
    max_event_time,
)
from staylens.functions.rates import ratio
from staylens.operators.engagement import (
    AsOf,
    filter_engagement_events,
    filter_valid_events,
    last_day,
    aggregate_per_user,
    filter_as_of,
)
from staylens.vocabulary import DEFAULT_VOCABULARY, SEGMENTS, Vocabulary

_REPORT_COLUMNS = (
    "activity_month",
    "active_users",
    "prior_month_active_users",
    "churned_users",
    "churn_rate",
)


def _build_monthly_flags(events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return (
        events.filter(is_event_type(*vocabulary.engagement, vocabulary.churn))
        .filter(F.col("event_time").isNotNull())
        .groupBy("user_id", month_start("event_time").alias("activity_month"))
        .agg(
            has_event_type(*vocabulary.engagement).alias("became_active"),
            has_event_type(vocabulary.churn).alias("churned"),
        )
    )


def _with_churn_rate(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the churn rate for each month with engagement. Window partitions hold one row per month."""
    month_window = Window.partitionBy(*by).orderBy("activity_month")
    return (
        counts.withColumn(
            "prior_month_active_users", F.lag("active_users").over(month_window)
        )
        .withColumn("churn_rate", ratio("churned_users", "prior_month_active_users"))
        .select(*by, *_REPORT_COLUMNS)
    )


def build_churn_series(user_months: DataFrame) -> DataFrame:
    """Compute monthly churn from user-month rows with `became_active` and `churned` flags."""
    has_user_id = F.col("user_id").isNotNull()
    counts = user_months.groupBy("activity_month").agg(
        F.max("became_active").alias("has_engagement"),
        F.count_if(has_user_id & (F.col("became_active") == 1)).alias("active_users"),
        F.count_if(has_user_id & (F.col("churned") == 1)).alias("churned_users"),
    )
    is_reported = F.col("activity_month").isNotNull() & (F.col("has_engagement") == 1)
    return _with_churn_rate(counts.filter(is_reported))


def monthly_churn(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return churned users divided by the previous active month's users, or null if undefined."""
    return build_churn_series(_build_monthly_flags(events, vocabulary)).orderBy(
        "activity_month"
    )


def to_churn_summary(churn: DataFrame) -> DataFrame:
    """Convert monthly churn to the dashboard schema, replacing null rates with 0."""
    base_columns = (
        "activity_month",
        "active_users",
        "churned_users",
        "prior_month_active_users",
    )
    return churn.select(
        *base_columns, F.coalesce("churn_rate", F.lit(0.0)).alias("churn_rate")
    )


def churn_summary(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return `monthly_churn` in the dashboard schema, with undefined rates reported as 0."""
    return to_churn_summary(monthly_churn(events, vocabulary))


def monthly_churned_users(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count distinct users with a churn event per month, including months without engagement."""
    churn_events = events.filter(
        is_event_type(vocabulary.churn) & F.col("event_time").isNotNull()
    )
    by_month = churn_events.groupBy(month_start("event_time").alias("activity_month"))
    return by_month.agg(F.count_distinct("user_id").alias("churned_users"))


def segment_churn(
    users: DataFrame,
    events: DataFrame,
    dimensions: Sequence[str] = SEGMENTS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute monthly churn of registered users for each value of each dimension."""
    segment_counts = (
        _build_monthly_flags(events, vocabulary)
        .join(users, "user_id")
        .groupBy("activity_month", *dimensions)
        .agg(F.sum("became_active").alias("active"), F.sum("churned").alias("churned"))
    )
    dimension_counts = (
        segment_counts.unpivot(
            ["activity_month", "active", "churned"], None, "dimension", "segment"
        )
        .groupBy("dimension", "segment", "activity_month")
        .agg(
            F.sum("active").alias("active_users"),
            F.sum("churned").alias("churned_users"),
        )
    )
    return _with_churn_rate(
        dimension_counts.filter(F.col("active_users") > 0), ["dimension", "segment"]
    )


def inactive_users(
    users: DataFrame,
    events: DataFrame,
    days: int = 45,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return registered users whose latest signup or engagement was at least `days` days ago."""
    last_seen = (
        filter_engagement_events(filter_as_of(events, as_of), vocabulary)
        .groupBy("user_id")
        .agg(F.to_date(F.max("event_time")).alias("last_engaged"))
    )
    last_active = F.greatest("signup_date", "last_engaged")
    inactivity = users.join(last_seen, "user_id", "left").select(
        "user_id",
        last_active.alias("last_active_date"),
        F.datediff(last_day(events, as_of), last_active).alias("inactive_days"),
    )
    return inactivity.filter(F.col("inactive_days") >= days)


def churn_survival(
    users: DataFrame,
    events: DataFrame,
    by: str = "plan",
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute Kaplan-Meier curves of days from signup to first churn, censoring non-churned users."""
    end_date = last_day(events, as_of)
    churn_dates = (
        filter_as_of(events, as_of)
        .filter(is_event_type(vocabulary.churn))
        .select("user_id", F.to_date("event_time").alias("churn_date"))
        .distinct()
    )
    on_or_after_signup = F.col("churn_date") >= F.col("signup_date")
    lifetimes = aggregate_per_user(
        users.filter(F.col("signup_date") <= end_date).select(
            "user_id", "signup_date", by
        ),
        churn_dates,
        first_churn=F.min(F.when(on_or_after_signup, F.col("churn_date"))),
    ).withColumn(
        "tenure_days", F.datediff(F.coalesce("first_churn", end_date), "signup_date")
    )
    tenure_counts = lifetimes.groupBy(by, "tenure_days").agg(
        F.count("*").alias("leaving"), F.count("first_churn").alias("churned_users")
    )
    segment_window = Window.partitionBy(by)
    conditional_survival = 1 - F.col("churned_users") / F.col("at_risk")
    return (
        tenure_counts.withColumn(
            "at_risk",
            F.sum("leaving").over(segment_window.orderBy(F.desc("tenure_days"))),
        )
        .filter(F.col("churned_users") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(segment_window.orderBy("tenure_days")),
        )
        .select(by, "tenure_days", "at_risk", "churned_users", "survival")
    )


def churn_reactivation(
    events: DataFrame,
    within_days: int = 30,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute reactivation counts, reactivation rate and mean days to return per churn month."""
    user_days = (
        filter_valid_events(events)
        .filter(is_event_type(*vocabulary.engagement, vocabulary.churn))
        .groupBy("user_id", F.to_date("event_time").alias("day"))
        .agg(
            min_event_time(vocabulary.churn).alias("churned_at"),
            max_event_time(*vocabulary.engagement).alias("engaged_at"),
        )
    )
    descending_window = Window.partitionBy("user_id").orderBy(F.desc("day"))
    later_days_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_active_date = F.min(
        F.when(F.col("engaged_at").isNotNull(), F.col("day"))
    ).over(later_days_window)
    returned_same_day = F.col("engaged_at") > F.col("churned_at")
    user_churns = (
        user_days.withColumn(
            "returned",
            F.when(returned_same_day, F.col("day")).otherwise(next_active_date),
        )
        .filter(F.col("churned_at").isNotNull())
        .groupBy("user_id", month_start("day").alias("churn_month"))
        # A user's earliest churn in a month also has the earliest return, so the minimums pair up.
        .agg(F.datediff(F.min("returned"), F.min("day")).alias("delay"))
    )
    return user_churns.groupBy("churn_month").agg(
        F.count("*").alias("churned_users"),
        F.count("delay").alias("returned_users"),
        F.count_if(F.col("delay") <= within_days).alias(
            f"returned_within_{within_days}_days"
        ),
        ratio(F.count("delay"), F.count("*")).alias("return_rate"),
        F.try_divide(F.sum("delay"), F.count("delay")).alias("mean_days_to_return"),
    )
