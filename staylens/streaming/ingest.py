"""Ingest the event stream into a validated, deduplicated table."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from staylens.functions.dates import month_start
from staylens.sources import schemas
from staylens.sources.batch_table import BatchTable
from staylens.sources.monthly_table import DeduplicatedTable, BatchExtent
from staylens.streaming.job import StreamJob, get_observed_metrics

_REQUIRED_COLUMNS = ("user_id", "event_time", "event_type")


class EventIngest(StreamJob):
    """Store deduplicated events and quarantine rows with a null user ID, event time or type.

    Duplicates can arrive arbitrarily late, so a watermark cannot safely expire deduplication state.
    Events are deduplicated against the clean table instead, and the streaming query is stateless.
    """

    def open_tables(self) -> None:
        date_schema = {"event_date": "date", "event_month": "date"}
        path = f"{self.folder}/clean_events"
        keys = [*schemas.EVENTS, *date_schema]
        schema = {**schemas.RECEIVED_EVENTS, **date_schema}
        self.clean = DeduplicatedTable(
            self.spark, path, schema, "event_month", keys, "event_date"
        )
        quarantine_schema = {**schemas.RECEIVED_EVENTS, "reason": "string"}
        self.table = BatchTable(
            self.spark, f"{self.folder}/quarantine", quarantine_schema
        )

    def transform(self, events: DataFrame) -> DataFrame:
        error_reasons = [
            F.when(F.col(name).isNull(), f"null_{name}") for name in _REQUIRED_COLUMNS
        ]
        return events.select(
            *schemas.RECEIVED_EVENTS, F.coalesce(*error_reasons).alias("reason")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reason").isNull()
        date_columns = {
            "event_date": F.to_date("event_time"),
            "event_month": month_start("event_time"),
        }
        # The quarantine write scans every row, so collect valid-row statistics in the same pass.
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            F.collect_set(F.when(is_valid, date_columns["event_date"])).alias("days"),
            F.count_if(is_valid).alias("row_count"),
        )

        def write_valid_events() -> None:
            extent = None
            if metrics := get_observed_metrics(observation):
                extent = BatchExtent(
                    months={day.replace(day=1) for day in metrics["days"]}, **metrics
                )
            self.clean.add(
                batch_id, batch_df.filter(is_valid).withColumns(date_columns), extent
            )

        self.table.write(
            batch_id, observed_df.filter(~is_valid), before_commit=write_valid_events
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their rejection reasons."""
        return self.table.read()

    def result(self) -> DataFrame:
        """Return event and distinct user counts by date and event type."""
        grouped_events = self.clean.read().groupBy("event_date", "event_type")
        return grouped_events.agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("users"),
        )
