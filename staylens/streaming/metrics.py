"""Exact streaming implementations of the core metrics."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import month_start
from staylens.functions.event_types import as_flag, is_event_type
from staylens.functions.rates import zero_if_null, ratio
from staylens.operators import cohorts
from staylens.operators.engagement import filter_engagement_events, filter_valid_events
from staylens.operators.shaping import calendar_window, union_by_name
from staylens.sources import schemas
from staylens.sources.batch_table import BatchTable, SnapshotTable, UpsertTable
from staylens.sources.key_filter import KeyFilter
from staylens.sources.monthly_table import DeduplicatedTable
from staylens.sources.scratch import cached, materialize
from staylens.streaming.job import StreamJob, deduplicate_stream, is_on_time
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def _increment_counts(
    table: UpsertTable, new_users: DataFrame, count_col: str
) -> DataFrame:
    """Return the stored `count_col` plus the number of new users, for affected keys only."""
    increments = new_users.groupBy(*table.keys).agg(F.count("*").alias("gained"))
    joined = increments.join(table.read(), list(table.keys), "left")
    return joined.select(
        *table.keys, (zero_if_null(count_col) + F.col("gained")).alias(count_col)
    )


class DailyActiveUsers(StreamJob):
    """Compute DAU from on-time engagement events and quarantine the early or late ones.

    Distinct user-days are stored in a table, and each batch reads only the dates of its on-time
    rows. Dates are never finalized, so a row counts even if its file arrives out of order.
    """

    def open_tables(self) -> None:
        user_days_schema = {
            "user_id": "bigint",
            "activity_date": "date",
            "activity_month": "date",
        }
        path = f"{self.folder}/user_days"
        keys = [*user_days_schema]
        self._seen = DeduplicatedTable(
            self.spark, path, user_days_schema, "activity_month", keys, "activity_date"
        )
        self._set_aside = BatchTable(
            self.spark, f"{self.folder}/not_on_time", self.reads
        )
        schema = {"activity_date": "date", "dau": "bigint"}
        self.table = UpsertTable(
            self.spark, f"{self.folder}/daily", schema, ["activity_date"]
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return filter_engagement_events(events, self.vocabulary)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._set_aside.write(batch_id, batch_df.filter(~is_on_time()))
        user_days = batch_df.filter(is_on_time()).select(
            "user_id", "activity_date", "activity_month"
        )
        self.table.write(
            batch_id,
            _increment_counts(self.table, self._seen.add(batch_id, user_days), "dau"),
        )

    def not_on_time(self) -> DataFrame:
        """Return the engagement events quarantined for arriving too early or too late."""
        return self._set_aside.read()

    def result(self) -> DataFrame:
        """Return DAU for every date so far, including dates still receiving events."""
        return self.table.read()


class MonthlyChurn(StreamJob):
    """Compute monthly active users, churned users and churn rate, with no lateness limit.

    The state store tracks the users seen in each month, so earlier batches are never reread.
    """

    reads = schemas.MINIMAL_EVENTS

    def open_tables(self) -> None:
        schema = {
            "activity_month": "date",
            "active_users": "bigint",
            "churned_users": "bigint",
            "churn_rate": "double",
        }
        self.table = SnapshotTable(self.spark, f"{self.folder}/monthly", schema)

    def transform(self, events: DataFrame) -> DataFrame:
        churn = self.vocabulary.churn
        relevant_events = filter_valid_events(events).filter(
            is_event_type(*self.vocabulary.engagement, churn)
        )
        month = month_start("event_time").alias("activity_month")
        return deduplicate_stream(
            relevant_events.select(
                "user_id", month, is_event_type(churn).alias("is_churn")
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.select(
            "activity_month",
            as_flag(~F.col("is_churn")).alias("active_users"),
            as_flag(F.col("is_churn")).alias("churned_users"),
        )
        by_month = union_by_name(increments, self.result()).groupBy("activity_month")
        counts = by_month.agg(
            F.sum("active_users").alias("active_users"),
            F.sum("churned_users").alias("churned_users"),
        )
        prior_months = calendar_window("activity_month").rowsBetween(
            Window.unboundedPreceding, -1
        )
        prior_active_users = F.last(
            F.nullifzero("active_users"), ignorenulls=True
        ).over(prior_months)
        self.table.write(
            batch_id,
            counts.withColumn("churn_rate", ratio("churned_users", prior_active_users)),
        )

    def result(self) -> DataFrame:
        """Return one row per month with engagement or churn."""
        return self.table.read()


class CohortRetention(StreamJob):
    """Compute cohort retention for a fixed set of users, with no lateness limit."""

    reads = schemas.MINIMAL_EVENTS

    def __init__(
        self, users: DataFrame, folder: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
    ):
        super().__init__(users.sparkSession, folder, vocabulary)
        self._users = users

    def open_tables(self) -> None:
        key_fields = {"cohort_month": "date", cohorts.OFFSET_COLUMN: "int"}
        metric_fields = {
            "cohort_users": "bigint",
            "active_users": "bigint",
            "retention_rate": "double",
        }
        self.table = UpsertTable(
            self.spark,
            f"{self.folder}/retention",
            key_fields | metric_fields,
            [*key_fields],
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return deduplicate_stream(
            filter_engagement_events(events, self.vocabulary).select(
                "user_id", "activity_month"
            )
        )

    @cached_property
    def _sizes(self) -> DataFrame:
        return materialize(cohorts.cohort_sizes(self._users))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            user_filter = KeyFilter(
                batch_df, F.xxhash64(F.col("user_id").cast("bigint")), batch_df.count()
            )
            new_user_months = cohorts.with_cohort_offset(
                user_filter.split(self._users)[0], batch_df, ()
            )
            updated_counts = _increment_counts(
                self.table, new_user_months, "active_users"
            )
            self.table.write(
                batch_id, cohorts.with_retention_rate(updated_counts, self._sizes)
            )

    def result(self) -> DataFrame:
        """Return one row per cohort and month since signup with at least one active user."""
        return self.table.read()
