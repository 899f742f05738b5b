"""Signup-to-activation funnels and drop-off analysis.

Stages are independent flags unless a function says otherwise: a user reaches a stage if they have
a matching event, in any order and at any time, so a later stage can have more users than an
earlier one.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import month_start, timestamp_ntz_literal, seconds_between
from staylens.functions.day_masks import bit_mask
from staylens.functions.event_types import (
    min_event_time,
    has_event_type,
    as_flag,
    is_event_type,
    max_event_time,
)
from staylens.functions.rates import zero_if_null, ratio
from staylens.operators.engagement import log_end_time, filter_valid_events
from staylens.operators.percentiles import exact_percentiles
from staylens.operators.shaping import union_by_name, with_subtotals
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, KEY_ACTION, SEGMENTS, Vocabulary

ALL_USERS = "All Users"
_WORD_BITS = 64


def get_distinct_event_types(events: DataFrame, most: int = 1000) -> list[str]:
    """Return the sorted distinct event types. Raise ValueError if there are more than `most`."""
    rows = events.select("event_type").dropna().distinct().take(most + 1)
    if len(rows) > most:
        raise ValueError(
            f"The log has more than {most} event types; name the ones you need"
        )
    return sorted(row.event_type for row in rows)


def event_type_flags(
    events: DataFrame,
    types: Sequence[str] | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return a 0/1 flag for each of `types` and the engagement event count per user in the log.

    `types` defaults to the vocabulary's event types. Use `get_distinct_event_types` to list every
    type in the log.
    """
    if types is None:
        lifecycle_types = (
            vocabulary.signup,
            vocabulary.onboarding,
            vocabulary.key_action,
        )
        types = (*lifecycle_types, vocabulary.churn, *vocabulary.engagement)
    valid_events = events.filter(
        F.col("user_id").isNotNull() & F.col("event_type").isNotNull()
    )
    flags = valid_events.groupBy("user_id").agg(
        *[has_event_type(name).alias(name) for name in dict.fromkeys(types)],
        F.count_if(is_event_type(*vocabulary.engagement)).alias("engagement_events"),
    )
    return flags.withColumn("became_active", as_flag(F.col("engagement_events") > 0))


def engagement_counts(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the engagement event count and `became_active` flag per user in the log."""
    return event_type_flags(events, (), vocabulary)


def _stage_columns(vocabulary: Vocabulary) -> list[str]:
    return [stage.column for stage in vocabulary.stages]


def join_stage_flags(
    users: DataFrame, flags: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Left join the per-user maximum of each stage flag to `users`. Unmatched users get 0."""
    stage_cols = _stage_columns(vocabulary)
    user_flags = flags.groupBy("user_id").agg(
        *[F.max(name).alias(name) for name in stage_cols]
    )
    return users.join(user_flags, "user_id", "left").fillna(0, stage_cols)


def user_stages(
    users: DataFrame,
    events: DataFrame,
    user_cols: Sequence[str] = SEGMENTS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return each registered user's four stage flags, along with `user_cols` from `users`."""
    stage_types = [name for stage in vocabulary.stages for name in stage.types]
    flags = events.filter(is_event_type(*stage_types)).select(
        "user_id",
        *[
            as_flag(is_event_type(*stage.types)).alias(stage.column)
            for stage in vocabulary.stages
        ],
    )
    return join_stage_flags(users.select("user_id", *user_cols), flags, vocabulary)


def _stage_sum_exprs(vocabulary: Vocabulary) -> list[Column]:
    return [
        zero_if_null(F.sum(name)).alias(name) for name in _stage_columns(vocabulary)
    ]


def build_long_funnel(
    stage_flags: DataFrame, by: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build the long-format funnel for `activation_funnel` from per-user stage flags."""
    label = F.col(by).cast("string")
    user_segment = F.when(label != ALL_USERS, label)
    segment_counts = (
        stage_flags.groupBy(by)
        .agg(*_stage_sum_exprs(vocabulary))
        .withColumn(
            "segment",
            F.explode(F.array_compact(F.array(F.lit(ALL_USERS), user_segment))),
        )
    )
    # Add a placeholder row so the total is reported even when there are no users.
    total_placeholder = stage_flags.sparkSession.sql("SELECT ? AS segment", [ALL_USERS])
    counts = (
        union_by_name(segment_counts, total_placeholder)
        .groupBy("segment")
        .agg(*_stage_sum_exprs(vocabulary))
    )

    stage_structs = [
        F.struct(
            F.lit(order).alias("stage_order"),
            F.lit(stage.label).alias("stage"),
            F.col(stage.column).alias("users"),
        )
        for order, stage in enumerate(vocabulary.stages, start=1)
    ]
    conversion = ratio("users", "signed_up")
    dropoff = ratio(F.col("signed_up") - F.col("users"), "signed_up")
    return (
        counts.select("segment", "signed_up", F.inline(F.array(*stage_structs)))
        .withColumn("conversion_from_signup", F.coalesce(conversion, F.lit(0.0)))
        .withColumn("dropoff_rate_from_signup", F.coalesce(dropoff, F.lit(1.0)))
        .drop("signed_up")
    )


def sort_funnel_total_first(funnel: DataFrame) -> DataFrame:
    """Sort a long-format funnel with the total first, then by segment name and stage order."""
    return funnel.orderBy(F.col("segment") != ALL_USERS, "segment", "stage_order")


def activation_funnel(
    users: DataFrame,
    events: DataFrame,
    by: str = "channel",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return one row per stage for all users and for each segment.

    Rates are relative to users with a signup event. Users whose segment label is null or equals
    `ALL_USERS` count only toward the total. A segment without signup events has conversion 0 and
    drop-off 1.
    """
    stage_flags = user_stages(users, events, [by], vocabulary)
    return sort_funnel_total_first(build_long_funnel(stage_flags, by, vocabulary))


def build_wide_funnel(stage_flags: DataFrame, by: str) -> DataFrame:
    """Build the wide-format funnel for `funnel_by_segment` from per-user stage flags."""
    counts = stage_flags.groupBy(by).agg(
        F.count("*").alias("signed_up_users"),
        F.sum("onboarded").alias("onboarded_users"),
        F.sum("first_key_action").alias("first_key_action_users"),
        F.sum("became_active").alias("active_users"),
    )
    without_key_action = F.col("signed_up_users") - F.col("first_key_action_users")
    with_rates = counts.withColumns(
        {
            "onboarding_rate": ratio("onboarded_users", "signed_up_users"),
            "key_action_rate": ratio("first_key_action_users", "signed_up_users"),
            "activation_rate": ratio("active_users", "signed_up_users"),
            "dropoff_before_key_action": ratio(without_key_action, "signed_up_users"),
        }
    )
    return with_rates.orderBy(F.desc("dropoff_before_key_action"), by)


def funnel_by_segment(
    users: DataFrame,
    events: DataFrame,
    by: str = "channel",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return one row per segment, including null, sorted by descending drop-off.

    Rates are relative to all registered users in the segment.
    """
    return build_wide_funnel(user_stages(users, events, [by], vocabulary), by)


def segment_extreme_exprs(stage: str = KEY_ACTION) -> list[Column]:
    """Return the aggregate expressions that `segment_extremes` applies to a long-format funnel."""
    is_candidate = (F.col("stage") == stage) & (F.col("segment") != ALL_USERS)
    conversion = F.when(is_candidate, F.col("conversion_from_signup"))

    def min_segment_by(sort_key: Column) -> Column:
        return F.min_by("segment", F.when(is_candidate, F.struct(sort_key, "segment")))

    return [
        min_segment_by(conversion).alias("weakest_segment"),
        F.min(conversion).alias("weakest_conversion"),
        min_segment_by(-conversion).alias("strongest_segment"),
        F.max(conversion).alias("strongest_conversion"),
    ]


def segment_extremes(funnel: DataFrame, stage: str = KEY_ACTION) -> DataFrame:
    """Return a long-format funnel's lowest- and highest-converting segments, breaking ties by name."""
    return funnel.agg(*segment_extreme_exprs(stage))


def funnel_cube(
    users: DataFrame,
    events: DataFrame,
    segments: Sequence[str] = SEGMENTS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return stage counts for every combination of signup month and segments, with subtotals."""
    dimensions = ["cohort_month", *segments]
    cohorts = users.withColumn("cohort_month", month_start("signup_date"))
    stage_flags = user_stages(cohorts, events, dimensions, vocabulary)
    counts = stage_flags.groupBy(*dimensions).agg(
        F.count("*").alias("users"), *_stage_sum_exprs(vocabulary)
    )
    return with_subtotals(counts, dimensions)


def _get_reached_stages(events: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each user's distinct `stage_id`s. IDs are packed into 64-bit masks for the shuffle."""
    stage_id = F.col("stage_id")
    required_feature = F.col("needed_feature")
    rules = (
        definitions.withColumnRenamed("feature", "needed_feature")
        .groupBy(
            "event_type",
            required_feature,
            (stage_id - stage_id % _WORD_BITS).alias("first_id"),
        )
        .agg(F.bit_or(bit_mask((stage_id % _WORD_BITS).cast("int"))).alias("bits"))
    )
    return (
        Lookup(rules)
        .join_to(events.filter(F.col("user_id").isNotNull()), ["event_type"], "inner")
        .filter(required_feature.isNull() | (required_feature == F.col("feature")))
        .groupBy("user_id", "first_id")
        .agg(F.bit_or("bits").alias("bits"))
        .repartition("user_id")
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .filter(F.getbit("bits", "bit") == 1)
        .select("user_id", (F.col("first_id") + F.col("bit")).alias("stage_id"))
    )


def configured_funnels(events: DataFrame, definitions: DataFrame) -> DataFrame:
    """Evaluate every funnel in a table of stage definitions in one pass over the log.

    Each definition row is one way to reach a stage: an event type and a feature, where a null
    feature matches any. `cumulative_users` counts users who reached the stage and all earlier ones.
    """
    stage_keys = ["funnel_name", "stage_order"]
    funnel_window = Window.partitionBy("funnel_name").orderBy("stage_order")
    ranked_stages = (
        definitions.select(stage_keys)
        .distinct()
        .withColumn("place", F.row_number().over(funnel_window))
    )
    stage_lookup = Lookup(
        ranked_stages.withColumn("stage_id", F.monotonically_increasing_id())
    )
    reached_stages = _get_reached_stages(
        events, definitions.join(stage_lookup.rows, stage_keys)
    )

    # A user has skipped no earlier stage if their row number equals the stage's funnel position.
    user_funnel_window = Window.partitionBy("user_id", "funnel_name").orderBy("place")
    counts = (
        stage_lookup.join_to(reached_stages, ["stage_id"], "inner")
        .withColumn(
            "unbroken", F.row_number().over(user_funnel_window) == F.col("place")
        )
        .groupBy("stage_id")
        .agg(
            F.count("*").alias("users"),
            F.count_if("unbroken").alias("cumulative_users"),
        )
    )
    conversion = F.coalesce(
        ratio("cumulative_users", F.first("users").over(funnel_window)), F.lit(0.0)
    )
    all_stages = stage_lookup.rows.join(counts, "stage_id", "left").fillna(0)
    return all_stages.select(
        *stage_keys, "users", "cumulative_users", conversion.alias("conversion")
    )


def user_milestones(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the times each user first reached each stage, was last active and last churned.

    Supports batch and streaming DataFrames.
    """
    return (
        filter_valid_events(events)
        .filter(is_event_type(*vocabulary.known_types))
        .groupBy("user_id")
        .agg(
            min_event_time(vocabulary.signup).alias("signup_time"),
            min_event_time(vocabulary.onboarding).alias("onboarded_time"),
            min_event_time(vocabulary.key_action).alias("key_action_time"),
            min_event_time(*vocabulary.engagement).alias("first_active_time"),
            max_event_time(*vocabulary.engagement).alias("last_active_time"),
            max_event_time(vocabulary.churn).alias("last_churned_time"),
        )
    )


def stalled_onboarding(
    events: DataFrame,
    grace_period: timedelta = timedelta(hours=24),
    as_of: datetime | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return users whose `grace_period` after first signup expired before they were onboarded."""
    lifecycle_events = events.filter(
        is_event_type(vocabulary.signup, vocabulary.onboarding)
    )
    if as_of is not None:
        lifecycle_events = lifecycle_events.filter(
            F.col("event_time") <= timestamp_ntz_literal(as_of)
        )
    deadline = F.col("signup_time") + F.lit(grace_period)
    missed_deadline = F.col("onboarded_time").isNull() | (
        F.col("onboarded_time") > deadline
    )
    return (
        user_milestones(lifecycle_events, vocabulary)
        .filter((deadline <= log_end_time(events, as_of)) & missed_deadline)
        .select("user_id", "signup_time", "onboarded_time")
    )


def _filter_engaged_by_deadline(
    candidates: DataFrame, engagement: DataFrame
) -> DataFrame:
    """Return the candidate users with an engagement event between `reached_at` and `deadline`.

    Daily min and max event times are enough to decide this, unless the whole interval falls
    strictly between them. Only those users need an event-level join.
    """

    def is_in_interval(time_col: str) -> Column:
        return F.col(time_col).between(F.col("reached_at"), F.col("deadline"))

    daily_bounds = engagement.groupBy("user_id", F.to_date("event_time")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    overlaps = (F.col("first") <= F.col("deadline")) & (
        F.col("last") >= F.col("reached_at")
    )
    overlapping_users = materialize(
        daily_bounds.join(candidates, "user_id")
        .filter(overlaps)
        .groupBy(*candidates.columns)
        .agg(F.max(is_in_interval("first") | is_in_interval("last")).alias("is_sure"))
    )
    events_to_check = Lookup(overlapping_users.filter("NOT is_sure")).join_to(
        engagement, ["user_id"], "inner"
    )
    confirmed_users = (
        events_to_check.filter(is_in_interval("event_time"))
        .select("user_id")
        .distinct()
    )
    return overlapping_users.filter("is_sure").select("user_id").union(confirmed_users)


def ordered_funnel(
    users: DataFrame,
    events: DataFrame,
    within: timedelta = timedelta(days=14),
    by: str = "channel",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute an ordered funnel with a conversion window of `within` from the first signup.

    Each stage must occur at or after the previous one, and joins only its own events to the users
    still in the funnel. The low-volume lifecycle events are materialized first, and engagement is
    pre-aggregated by user and day before the join.
    """
    valid_events = filter_valid_events(events).select(
        "user_id", "event_time", "event_type"
    )
    lifecycle_events = materialize(
        valid_events.filter(
            is_event_type(
                vocabulary.signup, vocabulary.onboarding, vocabulary.key_action
            )
        )
    )
    remaining_users = (
        lifecycle_events.filter(is_event_type(vocabulary.signup))
        .groupBy("user_id")
        .agg(F.min("event_time").alias("reached_at"))
        .withColumn("deadline", F.col("reached_at") + F.lit(within))
    )
    stage_users = []
    for event_type in (vocabulary.onboarding, vocabulary.key_action):
        candidates = Lookup(remaining_users)
        stage_users.append(candidates.rows)
        remaining_users = (
            candidates.join_to(
                lifecycle_events.filter(is_event_type(event_type)), ["user_id"], "inner"
            )
            .filter(F.col("event_time").between(F.col("reached_at"), F.col("deadline")))
            .groupBy("user_id", "deadline")
            .agg(F.min("event_time").alias("reached_at"))
        )
    activated_users = materialize(remaining_users)
    engaged_users = _filter_engaged_by_deadline(
        activated_users, valid_events.filter(is_event_type(*vocabulary.engagement))
    )
    depths = (
        union_by_name(*stage_users, activated_users, engaged_users)
        .groupBy("user_id")
        .agg(F.count("*").alias("depth"))
    )

    stage_count_exprs = [
        F.count_if(F.col("depth") > index) for index in range(len(vocabulary.stages))
    ]
    counts = (
        depths.join(users, "user_id")
        .groupBy(by)
        .agg(F.array(*stage_count_exprs).alias("at_stage"))
    )
    return counts.select(
        by, "at_stage", F.posexplode("at_stage").alias("done", "users")
    ).select(
        by,
        (F.col("done") + 1).alias("stage_order"),
        "users",
        ratio("users", F.get("at_stage", F.col("done") - 1)).alias(
            "conversion_from_previous"
        ),
    )


def time_to_activation(
    users: DataFrame,
    events: DataFrame,
    by: str = "channel",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute the exact median and p90 of seconds from signup to onboarding and to key action."""
    lifecycle_events = events.filter(
        is_event_type(vocabulary.signup, vocabulary.onboarding, vocabulary.key_action)
    )
    stage_times = F.create_map(
        F.lit(vocabulary.onboarding),
        F.col("onboarded_time"),
        F.lit(vocabulary.key_action),
        F.col("key_action_time"),
    )
    durations = (
        user_milestones(lifecycle_events, vocabulary)
        .join(users, "user_id")
        .select(by, "signup_time", F.explode(stage_times).alias("stage", "reached_at"))
        .withColumn("wait", seconds_between(F.col("reached_at"), F.col("signup_time")))
        .filter(F.col("wait").isNotNull())
        .withColumn("wait", F.greatest("wait", F.lit(0)))
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    summary = exact_percentiles(durations, [by, "stage"], "wait", percentiles)
    return summary.withColumnRenamed("size", "users")
