"""Account history derived from the change data capture (CDC) feed.

A change takes effect at `changed_at`, regardless of arrival time. If a user has several changes
with the same timestamp, the highest `update_id` takes precedence.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import epoch_hour, month_start
from staylens.functions.rates import zero_if_null
from staylens.operators.engagement import filter_engagement_events
from staylens.operators.histories import with_adjacent_value
from staylens.operators.shaping import null_safe_join, union_by_name
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

VERSION_COLUMNS = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each user in the change feed."""
    payload_columns = [
        name for name in updates.columns if name not in ("user_id", *VERSION_COLUMNS)
    ]
    latest = updates.groupBy("user_id").agg(
        F.max(F.struct(*VERSION_COLUMNS, *payload_columns)).alias("newest")
    )
    return latest.select("user_id", "newest.*")


def get_deleted_users(updates: DataFrame) -> DataFrame:
    """Return the users whose latest update is a deletion."""
    latest = get_latest_updates(
        updates.select("user_id", *VERSION_COLUMNS, "is_deleted")
    )
    return latest.filter("is_deleted").select("user_id")


def _build_plan_states(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each user's `state` effective from each `changed_at`, which is null for the initial state."""
    initial_states = users.select(
        "user_id", F.struct(F.lit(False).alias("is_deleted"), "plan").alias("state")
    )
    state = F.struct(
        "is_deleted", F.when(~F.col("is_deleted"), F.col("plan")).alias("plan")
    )
    grouped_updates = updates.groupBy("user_id", "changed_at")
    return union_by_name(
        grouped_updates.agg(F.max_by(state, "update_id").alias("state")), initial_states
    )


def plan_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each user's numbered plan periods (SCD Type 2).

    A deletion closes a period without opening a new one. To handle skew, periods are numbered
    within hourly buckets and offset by the period count of earlier buckets, so a high-volume
    account's full history is not sorted in a single task.
    """
    states = _build_plan_states(users, updates)
    hour = epoch_hour("changed_at")
    changes = materialize(
        with_adjacent_value(
            states, hour, ["changed_at"], "state", "before", backwards=True
        )
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .select("user_id", "changed_at", "state.*", hour.alias("hour"))
    )
    is_period_start = ~F.col("is_deleted")
    hourly_stats = changes.groupBy("user_id", "hour").agg(
        F.count_if(is_period_start).alias("opened"),
        F.min("changed_at").alias("first_change"),
    )
    user_window = Window.partitionBy("user_id").orderBy("hour")
    hourly_offsets = hourly_stats.select(
        "user_id",
        "hour",
        (F.sum("opened").over(user_window) - F.col("opened")).alias("opened_before"),
        F.lead("first_change").over(user_window).alias("next_change"),
    )
    hour_window = Window.partitionBy("user_id", "hour").orderBy("changed_at")
    periods = null_safe_join(changes, hourly_offsets, ["user_id", "hour"]).withColumns(
        {
            "period_no": (
                F.col("opened_before") + F.count_if(is_period_start).over(hour_window)
            ).cast("int"),
            "valid_from": F.col("changed_at"),
            "valid_to": F.coalesce(
                F.lead("changed_at").over(hour_window), "next_change"
            ),
        }
    )
    return periods.filter(is_period_start).select(
        "user_id", "period_no", "plan", "valid_from", "valid_to"
    )


def active_users_by_plan_held(
    users: DataFrame,
    events: DataFrame,
    updates: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Count monthly active users and events by the plan in effect at event time.

    This as-of join avoids pairing events with changes: both are unioned into one timeline, and the
    state is forward-filled within each hour, then across hours. Events on days with no account
    change are pre-aggregated to one row per user and day. Individual event timestamps are only
    needed for the few days with a change.
    """
    user_day_keys = ["user_id", "activity_date"]
    change_days = Lookup(
        updates.select("user_id", F.to_date("changed_at"))
        .toDF(*user_day_keys)
        .distinct()
    )
    engagement = filter_engagement_events(events, vocabulary)
    event_count = F.count("*").alias("events")
    unchanged_days = (
        engagement.groupBy(*user_day_keys)
        .agg(event_count)
        .join(change_days.rows, user_day_keys, "left_anti")
    )
    change_day_events = change_days.join_to(engagement, user_day_keys, "left_semi")
    usage = union_by_name(
        unchanged_days.withColumn(
            "moment", F.col("activity_date").cast("timestamp_ntz")
        ),
        change_day_events.groupBy("user_id", F.col("event_time").alias("moment")).agg(
            event_count
        ),
    ).drop("activity_date")
    timeline = union_by_name(
        _build_plan_states(users, updates).withColumnRenamed("changed_at", "moment"),
        usage,
    )

    def forward_fill_state(
        df: DataFrame, partition_keys: list[str], sort_keys: list[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(partition_keys)
            .orderBy(sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn("state", F.last("state", ignorenulls=True).over(window))

    # Change rows have null `events` and sort first, so they apply to events with the same timestamp.
    bucketed_timeline = timeline.withColumn("hour", epoch_hour("moment"))
    hourly_states = (
        forward_fill_state(bucketed_timeline, ["user_id", "hour"], ["moment", "events"])
        .groupBy("user_id", "hour", "state")
        .agg(
            F.max("moment").alias("moment"),
            zero_if_null(F.sum("events")).alias("events"),
        )
    )
    return (
        forward_fill_state(hourly_states, ["user_id"], ["moment"])
        .filter((F.col("events") > 0) & ~F.col("state.is_deleted"))
        .groupBy(
            month_start("moment").alias("activity_month"),
            F.col("state.plan").alias("plan"),
        )
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.sum("events").alias("engagement_events"),
        )
    )
