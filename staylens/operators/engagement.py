"""Filters and aggregations that reduce the event log to the grains used by the metrics.

Every aggregation here uses map-side partial aggregation, so even a high-volume account produces
only a few rows per input split. The rows per user are then bounded by the date range, which avoids
skew in joins and windows on `user_id`.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import month_start, timestamp_ntz_literal
from staylens.functions.day_masks import MAX_DAYS_IN_MONTH, day_mask_agg
from staylens.functions.event_types import (
    min_event_time,
    has_event_type,
    is_event_type,
    max_event_time,
)
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

AsOf = date | datetime | None


def log_end_time(events: DataFrame, as_of: AsOf = None) -> Column:
    """Return the log's end timestamp: `as_of` if given, otherwise the latest event time."""
    if as_of is not None:
        return timestamp_ntz_literal(as_of)
    return events.select(F.max("event_time")).scalar()


def last_day(events: DataFrame, as_of: AsOf = None) -> Column:
    """Return the date of `log_end_time`."""
    return F.to_date(log_end_time(events, as_of))


def collect_log_end_date(events: DataFrame, as_of: AsOf = None) -> Column:
    """Eagerly resolve `last_day` to a literal, avoiding a rescan in each Spark job."""
    end_time = events.agg(F.max("event_time")).first()[0] if as_of is None else as_of
    return F.to_date(timestamp_ntz_literal(end_time))


def filter_as_of(events: DataFrame, as_of: AsOf) -> DataFrame:
    """Drop events dated after the day of `as_of`, or return all events if `as_of` is None."""
    if as_of is None:
        return events
    next_midnight = F.date_add(last_day(events, as_of), 1).cast("timestamp_ntz")
    return events.filter(
        F.col("event_time").isNull() | (F.col("event_time") < next_midnight)
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `user_id` and `event_time`."""
    return events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def engagement_events(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return timestamped engagement events with date and month, keeping duplicates and null users."""
    engagement = events.filter(
        is_event_type(*vocabulary.engagement) & F.col("event_time").isNotNull()
    )
    return engagement.withColumns(
        {
            "activity_date": F.to_date("event_time"),
            "activity_month": month_start("event_time"),
        }
    )


def filter_engagement_events(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the rows of `engagement_events` with a non-null `user_id`."""
    return engagement_events(filter_valid_events(events), vocabulary)


def monthly_activity(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return one row per user and calendar month with engagement."""
    return (
        filter_engagement_events(events, vocabulary)
        .select("user_id", "activity_month")
        .distinct()
    )


def build_day_masks(engagement: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate active days into a `day_mask` bitmask per user, month and `extra_keys`."""
    grouped = engagement.groupBy("user_id", "activity_month", *extra_keys)
    return grouped.agg(day_mask_agg("activity_date").alias("day_mask"))


def explode_day_masks(masks: DataFrame) -> DataFrame:
    """Explode each `day_mask` into one row per active day, stored in `activity_date`."""
    all_days = masks.withColumn(
        "_day", F.explode(F.sequence(F.lit(0), F.lit(MAX_DAYS_IN_MONTH - 1)))
    )
    active_days = all_days.filter(F.getbit("day_mask", "_day") == 1)
    return active_days.withColumn(
        "activity_date", F.date_add("activity_month", "_day")
    ).drop("_day")


def get_user_active_days(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return one row per user and active day, repartitioning by user before exploding the masks."""
    masks = build_day_masks(filter_engagement_events(events, vocabulary)).repartition(
        "user_id"
    )
    return explode_day_masks(masks).select("user_id", "activity_date")


def user_months(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY, **extra_aggs: Column
) -> DataFrame:
    """Aggregate activity and lifecycle events per user and month in a single scan.

    A null user or month forms its own group, and `day_mask` is 0 in a month without engagement.
    Spark prunes columns that the caller does not use. `extra_aggs` adds further named aggregates.
    """
    engagement_date = F.when(
        is_event_type(*vocabulary.engagement), F.to_date("event_time")
    )
    return (
        events.filter(is_event_type(*vocabulary.known_types))
        .groupBy("user_id", month_start("event_time").alias("activity_month"))
        .agg(
            day_mask_agg(engagement_date).alias("day_mask"),
            *[
                has_event_type(*stage.types).alias(stage.column)
                for stage in vocabulary.stages
            ],
            has_event_type(vocabulary.churn).alias("churned"),
            min_event_time(vocabulary.signup).alias("signup_time"),
            min_event_time(vocabulary.onboarding).alias("onboarded_time"),
            min_event_time(vocabulary.key_action).alias("key_action_time"),
            max_event_time(*vocabulary.engagement).alias("last_active_time"),
            max_event_time(vocabulary.churn).alias("last_churned_time"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
    )


def is_active_month() -> Column:
    """Check whether a row from `user_months` has engagement."""
    return F.col("day_mask") != 0


def aggregate_per_user(
    users: DataFrame, months: DataFrame, **aggregates: Column
) -> DataFrame:
    """Left join `users` to `months` on `user_id` and compute the named aggregates per user.

    The aggregates may reference columns from either side, and they reuse the join's partitioning.
    """
    joined = users.join(months, "user_id", "left")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return joined.groupBy(*users.columns).agg(*agg_exprs)
