"""User journey analysis: first-session paths, step transitions and drop-off points."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import timestamp_ntz_literal
from staylens.functions.event_types import (
    has_event_type,
    is_event_type,
    decode_event_type,
    encode_event_type,
)
from staylens.functions.rates import ratio
from staylens.operators.engagement import filter_valid_events
from staylens.operators.histories import (
    SkewSplitHistories,
    find_heavy_users,
    deduplicate_and_split_by_skew,
    with_next_step,
)
from staylens.operators.sessions import SESSION_GAP
from staylens.operators.shaping import union_by_name
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def _steps(events: DataFrame, types: tuple[str, ...]) -> DataFrame:
    matching_events = filter_valid_events(events).filter(is_event_type(*types))
    return matching_events.select(
        "user_id", "event_time", encode_event_type(types).alias("step")
    )


def first_session_paths(
    events: DataFrame,
    length: int = 4,
    gap: timedelta = SESSION_GAP,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the initial event paths of users' first sessions, with each path's key action rate.

    Spark pushes down the rank filter, so each partition emits only the first `length` steps per user.
    """
    types = tuple(sorted(vocabulary.engagement))
    user_window = Window.partitionBy("user_id").orderBy("event_time", "step")
    exceeds_gap = F.col("event_time") > F.lag("event_time").over(user_window) + F.lit(
        gap
    )
    steps = _steps(events, types)
    heavy_users = find_heavy_users(steps)
    # Duplicate steps share a dense rank, so only heavy users need to be deduplicated up front.
    histories = [
        heavy_users.join_to(steps, ["user_id"], "left_anti"),
        heavy_users.join_to(steps, ["user_id"], "left_semi").distinct(),
    ]
    first_steps = (
        union_by_name(*histories)
        .withColumn("place", F.dense_rank().over(user_window))
        .filter(F.col("place") <= length)
        .withColumn("after_pause", exceeds_gap)
        .withColumn("pauses", F.count_if("after_pause").over(user_window))
        .filter(F.col("pauses") == 0)
    )
    step_exprs = [
        decode_event_type(
            types, F.max(F.when(F.col("place") == position, F.col("step")))
        )
        for position in range(1, length + 1)
    ]
    paths = first_steps.groupBy("user_id").agg(
        F.concat_ws(">", *step_exprs).alias("path")
    )
    activated_users = (
        events.filter(is_event_type(vocabulary.key_action)).select("user_id").distinct()
    )
    return (
        paths.join(
            activated_users.withColumn("activated", F.lit(True)), "user_id", "left"
        )
        .groupBy("path")
        .agg(
            F.count("*").alias("users"), F.count("activated").alias("key_action_users")
        )
        .withColumn("key_action_rate", ratio("key_action_users", "users"))
    )


def step_transitions(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count transitions between consecutive event types, using 'end' after a user's last event."""
    types = vocabulary.known_types
    per_user_counts = [
        transitions.groupBy("user_id", "step", "next").count()
        for transitions in with_next_step(
            deduplicate_and_split_by_skew(_steps(events, types)), "step", "next"
        )
    ]
    counts = (
        union_by_name(*per_user_counts)
        .groupBy("step", "next")
        .agg(F.sum("count").alias("transitions"), F.count("*").alias("users"))
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("step"))
    return counts.select(
        decode_event_type(types, F.col("step")).alias("from_step"),
        F.coalesce(decode_event_type(types, F.col("next")), F.lit("end")).alias(
            "to_step"
        ),
        "transitions",
        "users",
        ratio("transitions", total_outgoing).alias("share"),
    )


def dropoff_last_steps(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count users who signed up but never reached the key action, by their last engagement event."""
    # The minimum of this struct is the latest event, with ties broken by event type and feature.
    recency_key = F.struct(
        (timestamp_ntz_literal(datetime(1970, 1, 1)) - F.col("event_time")).alias(
            "age"
        ),
        "event_type",
        F.col("feature").isNull().alias("is_unnamed"),
        "feature",
    )
    is_engagement = (
        is_event_type(*vocabulary.engagement) & F.col("event_time").isNotNull()
    )
    user_summary = (
        events.filter(
            F.col("user_id").isNotNull() & is_event_type(*vocabulary.known_types)
        )
        .groupBy("user_id")
        .agg(
            has_event_type(vocabulary.signup).alias("signed_up"),
            has_event_type(vocabulary.onboarding).alias("onboarded"),
            has_event_type(vocabulary.key_action).alias("activated"),
            F.min(F.when(is_engagement, recency_key)).alias("last"),
        )
    )
    dropoff_counts = materialize(
        user_summary.filter((F.col("signed_up") == 1) & (F.col("activated") == 0))
        .groupBy(
            "onboarded",
            F.col("last.event_type").alias("last_event_type"),
            F.col("last.feature").alias("last_feature"),
        )
        .agg(F.count("*").alias("users"))
    )
    return dropoff_counts.withColumn(
        "share", ratio("users", dropoff_counts.select(F.sum("users")).scalar())
    )


def count_feature_transitions(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count feature-to-feature transitions up to each user's first key action, if any.

    A null `next_feature` marks the end of a journey, and `successes` counts how many of those
    `moves` ended in the key action.
    """
    # Encode key actions as null-feature steps so one shuffle both finds the goal and sorts the steps.
    is_goal = is_event_type(vocabulary.key_action)
    is_step = is_event_type(*vocabulary.engagement) & F.col("feature").isNotNull()
    journey_events = filter_valid_events(events).filter(is_goal | is_step)
    feature = F.when(~is_goal, F.col("feature")).alias("feature")
    ordinary, skewed = deduplicate_and_split_by_skew(
        journey_events.select("user_id", "event_time", feature)
    )
    goal_time = F.min(F.when(F.col("feature").isNull(), F.col("event_time")))
    skewed_goals = skewed.filter(F.col("feature").isNull()).groupBy("user_id")
    with_goal_times = (
        ordinary.withColumn("goal_time", goal_time.over(Window.partitionBy("user_id"))),
        Lookup(skewed_goals.agg(goal_time.alias("goal_time"))).join_to(
            skewed, ["user_id"]
        ),
    )
    reaches_goal = F.col("goal_time").isNotNull()
    is_before_goal = ~reaches_goal | (F.col("event_time") < F.col("goal_time"))
    steps = [
        df.filter(is_before_goal).withColumn("reaches_goal", reaches_goal)
        for df in with_goal_times
    ]
    transitions = union_by_name(
        *with_next_step(SkewSplitHistories(*steps), "feature", "next_feature")
    )
    is_conversion = F.col("next_feature").isNull() & F.col("reaches_goal")
    return transitions.groupBy("feature", "next_feature").agg(
        F.count("*").alias("moves"), F.count_if(is_conversion).alias("successes")
    )
