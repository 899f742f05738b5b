"""Incrementally refresh the user-month activity table without rescanning the full event log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.day_masks import day_mask_agg
from staylens.operators.engagement import filter_engagement_events
from staylens.operators.shaping import union_by_name
from staylens.sources import files, schemas
from staylens.sources.deliveries import filter_received_between
from staylens.sources.monthly_table import MonthlyTable
from staylens.sources.scratch import materialize, temporary_tables
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_KEY_COLUMNS = ("user_id", "activity_month")
_SCHEMA = {
    "user_id": "bigint",
    "activity_month": "date",
    "day_mask": "int",
    "first_event_time": "timestamp_ntz",
    "last_event_time": "timestamp_ntz",
}


class ActivityTable:
    """Persisted table with one row per user and active month, used for MAU, retention and churn.

    Active days are stored as a bitmask and event times as min/max values, so merges are idempotent
    and an interrupted load can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        self._table = MonthlyTable(
            spark, f"{store_dir}/user_months", _SCHEMA, "activity_month"
        )
        self._loads = files.Journal(spark, f"{store_dir}/_user_month_loads")
        self._vocabulary = vocabulary

    @property
    def loaded_through(self) -> datetime | None:
        """The high-water mark: the latest `received_at` merged so far."""
        entry = self._loads.last()
        return entry and datetime.fromisoformat(entry["received_through"])

    def read(self) -> DataFrame:
        """Read the table, replacing the day bitmask with a count of active days."""
        active_days = F.bit_count("day_mask").alias("active_days")
        return self._table.read().select(
            *_KEY_COLUMNS, active_days, "first_event_time", "last_event_time"
        )

    @temporary_tables()
    def refresh(self, events: DataFrame, until: datetime | None = None) -> None:
        """Merge events received since the last load, up to `until`, into their month partitions."""
        self._table.recover()
        events = schemas.enforce_schema(events, schemas.RECEIVED_EVENTS, "events")
        # Include the high-water mark: more rows with that timestamp may have arrived since.
        new_events = filter_received_between(events, self.loaded_through, until)
        batch = materialize(
            filter_engagement_events(new_events, self._vocabulary)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                day_mask_agg("activity_date").alias("day_mask"),
                F.min("event_time").alias("first_event_time"),
                F.max("event_time").alias("last_event_time"),
                F.max("received_at").alias("received_at"),
            )
        )
        affected_months = batch.groupBy("activity_month").agg(F.max("received_at"))
        max_received_by_month = dict(affected_months.collect())
        if not max_received_by_month:
            return
        merged = (
            union_by_name(batch, self._table.read(max_received_by_month))
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.bit_or("day_mask").alias("day_mask"),
                F.min("first_event_time").alias("first_event_time"),
                F.max("last_event_time").alias("last_event_time"),
            )
        )
        self._table.replace(merged, max_received_by_month)
        self._loads.append({"received_through": max(max_received_by_month.values())})
