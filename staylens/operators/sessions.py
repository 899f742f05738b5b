"""Sessionize engagement events. Inactivity longer than the session gap ends a user's session."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import window_start, seconds_between
from staylens.functions.event_types import encode_event_type
from staylens.operators.engagement import filter_engagement_events
from staylens.operators.histories import deduplicate_and_split_by_skew
from staylens.operators.shaping import union_by_name
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

SESSION_GAP = timedelta(minutes=30)


def build_activity_spans(
    engagement: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each user's first and last event time per tumbling window of length `gap`.

    A span never crosses a session boundary. The number of spans per user is bounded by the
    number of windows, regardless of event volume.
    """
    bucketed = engagement.select(
        "user_id", "event_time", window_start("event_time", gap).alias("slot")
    )
    spans = bucketed.groupBy("user_id", "slot").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at")
    )
    return spans.drop("slot")


def _with_session_start(
    spans: DataFrame, gap: timedelta, *partition_keys: str
) -> DataFrame:
    """Set each span's `started_at` to its session start, grouping spans at most `gap` apart."""
    window = Window.partitionBy(*partition_keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("started_at") <= max_previous_end + F.lit(gap)
    flagged = spans.withColumn(
        "_opens", F.when(is_same_session, None).otherwise(F.col("started_at"))
    )
    session_start = F.max("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn("started_at", session_start).drop("_opens")


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's spans into sessions when they overlap or are at most `gap` apart."""
    by_session = _with_session_start(spans, gap, "user_id").groupBy(
        "user_id", "started_at"
    )
    return by_session.agg(F.max("ended_at").alias("ended_at"))


def _sessionize_heavy_users(hours: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate heavy users' events by partial session and feature, and add the session start.

    To limit skew, each hour is sessionized separately. Only the start and end times of these
    partial sessions, at most a few rows per hour, enter the per-user window that merges them
    across hour boundaries.
    """
    partial_sessions = materialize(
        _with_session_start(hours, gap, "user_id", "hour")
        .groupBy("user_id", "hour", F.col("started_at").alias("visit"), "feature")
        .agg(F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"))
    )
    spans = partial_sessions.groupBy("user_id", "visit").agg(
        F.max("ended_at").alias("ended_at")
    )
    session_starts = _with_session_start(
        spans.withColumn("started_at", F.col("visit")), gap, "user_id"
    )
    return partial_sessions.join(session_starts.drop("ended_at"), ["user_id", "visit"])


def user_sessions(
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return one row per session, of any duration, with distinct event and feature counts."""
    event_type_code = encode_event_type(vocabulary.engagement).alias("kind")
    engagement = filter_engagement_events(events, vocabulary).select(
        "user_id", "event_time", event_type_code, "feature"
    )
    event_time = F.col("event_time")
    regular_spans, heavy_spans = (
        df.withColumns(
            {"started_at": event_time, "ended_at": event_time, "events": F.lit(1)}
        )
        for df in deduplicate_and_split_by_skew(engagement)
    )

    def aggregate_sessions(sessionized: DataFrame, feature_count: Column) -> DataFrame:
        return sessionized.groupBy("user_id", "started_at").agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("event_count"),
            feature_count.cast("long").alias("feature_count"),
        )

    # collect_set is cheaper than count_distinct, but its size is only bounded for regular users.
    return union_by_name(
        aggregate_sessions(
            _with_session_start(regular_spans, gap, "user_id"),
            F.size(F.collect_set("feature")),
        ),
        aggregate_sessions(
            _sessionize_heavy_users(heavy_spans, gap), F.count_distinct("feature")
        ),
    )


def pauses(
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the time between each user's consecutive sessions, in whole seconds."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    spans = build_activity_spans(filter_engagement_events(events, vocabulary), gap)
    paused_at = F.col("paused_at")
    resumed_at = F.col("started_at")
    return (
        spans.withColumn("paused_at", F.lag("ended_at").over(user_window))
        .filter(resumed_at > paused_at + F.lit(gap))
        .select(
            "user_id", seconds_between(resumed_at, paused_at).alias("pause_seconds")
        )
    )


def daily_session_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate session count, distinct users and total seconds by session start date."""
    return sessions.groupBy(F.to_date("started_at").alias("session_date")).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum(seconds_between(F.col("ended_at"), F.col("started_at"))).alias(
            "total_seconds"
        ),
    )
