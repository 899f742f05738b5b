"""Streaming user lifecycle state, and the nudges and alerts that it triggers.

Spark keeps one state row per user, and partial aggregation before the shuffle limits skew from
high-volume accounts. In jobs that track time, rows that update no user's state are grouped under
a null key, so every event advances the clock, even for users who send no further events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import timestamp_ntz_literal
from staylens.functions.event_types import min_event_time, is_event_type
from staylens.operators.funnel import user_milestones
from staylens.operators.shaping import union_by_name
from staylens.sources import schemas
from staylens.sources.batch_table import BatchTable, SnapshotTable, UpsertTable
from staylens.sources.scratch import cached
from staylens.streaming.job import StreamJob


class UserMilestones(StreamJob):
    """Track when each user first reached each funnel stage, was last active and last churned."""

    reads = schemas.MINIMAL_EVENTS
    output_mode = "update"

    def open_tables(self) -> None:
        empty_events = schemas.create_empty_df(self.spark, self.reads)
        schema = dict(self.transform(empty_events).dtypes)
        self.table = UpsertTable(
            self.spark, f"{self.folder}/milestones", schema, ["user_id"]
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return user_milestones(events, self.vocabulary)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return one row per user with at least one milestone."""
        return self.table.read()


class OnboardingNudges(StreamJob):
    """Nudge each user whose onboarding event has not arrived within `grace` of their signup event.

    Deadlines use arrival time, since a nudge can only depend on events already received. Each
    deadline is evaluated only in the batch where the clock passes it, so nobody is nudged twice.
    A signup delivered out of order, after its deadline, triggers an immediate nudge unless the
    user has already onboarded or been nudged.
    """

    reads = schemas.drop_columns(schemas.RECEIVED_EVENTS, "event_time", "feature")
    output_mode = "update"
    grace = timedelta(hours=24)

    def open_tables(self) -> None:
        timestamp_fields = {
            "signup_received_at": "timestamp_ntz",
            "nudge_at": "timestamp_ntz",
        }
        schema = {"user_id": "bigint", **timestamp_fields}
        self.outbox = BatchTable(self.spark, f"{self.folder}/outbox", schema)
        self.table = SnapshotTable(self.spark, f"{self.folder}/waiting", schema)

    def transform(self, events: DataFrame) -> DataFrame:
        signup = self.vocabulary.signup
        onboarding = self.vocabulary.onboarding
        user_key = F.when(is_event_type(signup, onboarding), F.col("user_id")).alias(
            "user_id"
        )
        return events.groupBy(user_key).agg(
            min_event_time(signup, clock="received_at").alias("signup_received_at"),
            min_event_time(onboarding, clock="received_at").alias("onboarded_at"),
            F.max("received_at").alias("clock"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_clock = timestamp_ntz_literal(self.table.progress.get("clock"))
        nudge_at = F.col("nudge_at")
        onboarded_at = F.col("onboarded_at")
        with cached(batch_df):
            clock = batch_df.agg(F.greatest(F.max("clock"), previous_clock)).first()[0]
            candidates = (
                union_by_name(
                    batch_df.filter(F.col("user_id").isNotNull()), self.table.read()
                )
                .groupBy("user_id")
                .agg(
                    *[
                        F.min(name).alias(name)
                        for name in ("signup_received_at", "onboarded_at")
                    ]
                )
                .withColumn("nudge_at", F.col("signup_received_at") + F.lit(self.grace))
                .filter(onboarded_at.isNull() | (onboarded_at > nudge_at))
            )
            pending = candidates.filter(
                previous_clock.isNull() | (nudge_at >= previous_clock)
            )
            due = pending.filter(nudge_at < timestamp_ntz_literal(clock))
            overdue = candidates.filter(
                (nudge_at < previous_clock) & onboarded_at.isNull()
            )
            if not overdue.isEmpty():
                already_nudged = self.outbox.read(range(batch_id))
                due = due.unionByName(
                    overdue.join(already_nudged, "user_id", "left_anti")
                )
            self.outbox.write(batch_id, due)
            self.table.write(
                batch_id,
                pending.filter(nudge_at >= timestamp_ntz_literal(clock)),
                clock=clock,
            )

    def result(self) -> DataFrame:
        """Return all nudges emitted so far."""
        return self.outbox.read()


class InactivityAlerts(StreamJob):
    """Raise an alert for each activity gap over `idle_days`, and close it when the user returns.

    A user's state is their set of active dates, so it grows by at most one entry per day. All their
    alerts are upserted as a single row, so a late event can add, update or retract any of them.
    """

    reads = schemas.MINIMAL_EVENTS
    output_mode = "update"
    idle_days = 45

    def open_tables(self) -> None:
        alerts_type = (
            "array<struct<last_active_date:date,alert_date:date,returned_date:date>>"
        )
        schema = {"user_id": "bigint", "last_seen": "date", "alerts": alerts_type}
        self.table = UpsertTable(
            self.spark, f"{self.folder}/alerts", schema, ["user_id"]
        )

    def transform(self, events: DataFrame) -> DataFrame:
        event_date = F.to_date("event_time")
        user_key = F.when(
            is_event_type(*self.vocabulary.engagement), F.col("user_id")
        ).alias("user_id")
        dated_events = events.filter(F.col("event_time").isNotNull())
        return dated_events.groupBy(user_key).agg(
            F.sort_array(F.collect_set(event_date)).alias("days")
        )

    def _alert(self, last_active_date: Column, returned_date: Column) -> Column:
        return F.struct(
            last_active_date.alias("last_active_date"),
            F.date_add(last_active_date, self.idle_days).alias("alert_date"),
            returned_date.cast("date").alias("returned_date"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_date_str = self.table.progress.get("today")
        previous_date = F.lit(previous_date_str).cast("date")
        with cached(batch_df.withColumn("last_seen", F.array_max("days"))) as activity:
            latest_date_str = activity.agg(
                F.greatest(F.max("last_seen"), previous_date).cast("string")
            ).first()[0]
            latest_date = F.lit(latest_date_str).cast("date")
            updates = self._alerts_of(
                activity.filter(F.col("user_id").isNotNull()), latest_date
            )
            if previous_date_str not in (None, latest_date_str):
                newly_idle = self._newly_idle(previous_date, latest_date).join(
                    activity, "user_id", "left_anti"
                )
                updates = updates.unionByName(newly_idle)
            self.table.write(batch_id, updates, today=latest_date_str)

    def _alerts_of(self, users: DataFrame, latest_date: Column) -> DataFrame:
        def should_alert(gap: Column) -> Column:
            alert_date = gap["alert_date"]
            return F.coalesce(
                gap["returned_date"] > alert_date, alert_date <= latest_date
            )

        gaps = F.transform(
            "days", lambda day, index: self._alert(day, F.get("days", index + 1))
        )
        return users.select(
            "user_id", "last_seen", F.filter(gaps, should_alert).alias("alerts")
        )

    def _newly_idle(self, previous_date: Column, latest_date: Column) -> DataFrame:
        """Return newly idle users with an alert appended. Only needed when the date advances."""
        alert_date = F.date_add("last_seen", self.idle_days)
        alerts = F.array_append("alerts", self._alert(F.col("last_seen"), F.lit(None)))
        return (
            self.table.read()
            .filter((alert_date > previous_date) & (alert_date <= latest_date))
            .withColumn("alerts", alerts)
        )

    def result(self) -> DataFrame:
        """Return one row per alert."""
        return self.table.read().select("user_id", F.inline("alerts"))
