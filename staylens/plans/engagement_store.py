"""Engagement events partitioned by month. Closed months can be rebuilt to backfill late events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import month_start, timestamp_ntz_literal
from staylens.operators.engagement import engagement_events
from staylens.sources.monthly_table import MonthlyTable
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_SCHEMA = {"user_id": "bigint", "activity_date": "date", "activity_month": "date"}


def get_latest_arrival_month(events: DataFrame) -> date | None:
    """Return the month start of the latest `received_at`, or None if there are no events."""
    return events.agg(month_start(F.max("received_at"))).first()[0]


def get_previous_month(month: date) -> date:
    """Return the first day of the month before the one containing `month`."""
    return (month.replace(day=1) - timedelta(days=1)).replace(day=1)


class EngagementStore:
    """Stores one row per engagement event, including duplicates and rows with a null `user_id`."""

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        self.table = MonthlyTable(
            spark, f"{store_dir}/engagement", _SCHEMA, "activity_month"
        )
        self._vocabulary = vocabulary

    def load(self, events: DataFrame, received_before: date | None = None) -> None:
        """Load engagement events, optionally only those received before a cutoff date."""
        if received_before is not None:
            events = events.filter(
                F.col("received_at") < timestamp_ntz_literal(received_before)
            )
        self.table.write(engagement_events(events, self._vocabulary))

    def rebuild_month(self, events: DataFrame, month: date) -> None:
        """Overwrite one month partition from the event log, leaving other partitions untouched.

        If the log is partitioned by `event_date` or `event_month`, only that month is scanned.
        """
        first_day = month.replace(day=1)
        start = timestamp_ntz_literal(first_day)
        end = F.add_months(start, 1).cast("timestamp_ntz")
        month_events = events.filter(
            (F.col("event_time") >= start) & (F.col("event_time") < end)
        )
        for partition_col in {"event_date", "event_month"}.intersection(events.columns):
            month_events = month_events.filter(
                month_start(partition_col) == F.to_date(start)
            )
        self.table.recover()
        self.table.replace(
            engagement_events(month_events, self._vocabulary), [first_day]
        )

    def daily_totals(self) -> DataFrame:
        """Count stored events and distinct users per day."""
        by_day = self.table.read().groupBy("activity_date", "activity_month")
        return by_day.agg(
            F.count("*").alias("engagement_events"),
            F.count_distinct("user_id").alias("dau"),
        )
