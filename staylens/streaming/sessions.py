"""Streaming sessionization."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from staylens.functions.dates import timestamp_ntz_literal
from staylens.operators.engagement import filter_engagement_events
from staylens.operators.sessions import (
    SESSION_GAP,
    build_activity_spans,
    daily_session_totals,
    merge_spans,
)
from staylens.sources import schemas
from staylens.sources.batch_table import BatchTable, SnapshotTable
from staylens.sources.scratch import cached
from staylens.streaming.job import (
    ALLOWED_LATENESS,
    MAX_OUT_OF_ORDERNESS,
    StreamJob,
    is_on_time,
    get_observed_metrics,
)


class Sessions(StreamJob):
    """Sessionize on-time events. A delayed event can extend a session or merge two.

    Each batch merges its events with the open sessions and closes those that no on-time event can
    still affect. Closed sessions are never reprocessed. Spark's `session_window` is not used
    because it would emit a session only when it closes, three days later.
    """

    reads = schemas.drop_columns(schemas.RECEIVED_EVENTS, "feature")

    def open_tables(self) -> None:
        schema = {
            "user_id": "bigint",
            "started_at": "timestamp_ntz",
            "ended_at": "timestamp_ntz",
        }
        self._closed = BatchTable(self.spark, f"{self.folder}/closed_sessions", schema)
        self.table = SnapshotTable(self.spark, f"{self.folder}/open_sessions", schema)

    def transform(self, events: DataFrame) -> DataFrame:
        on_time_events = filter_engagement_events(events, self.vocabulary).filter(
            is_on_time()
        )
        return on_time_events.select("user_id", "event_time", "received_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        spans = build_activity_spans(
            batch_df.observe(observation, F.max("received_at").alias("latest"))
        )
        with cached(merge_spans(spans.unionByName(self.table.read()))) as sessions:
            # The first action on `sessions` scans the batch, which also populates the observation.
            latest_arrival = (
                get_observed_metrics(observation).get("latest")
                if sessions.take(1)
                else None
            )
            clock = timestamp_ntz_literal(latest_arrival)
            is_closed = (
                F.col("ended_at")
                + F.lit(SESSION_GAP + ALLOWED_LATENESS + MAX_OUT_OF_ORDERNESS)
                < clock
            )
            self._closed.write(batch_id, sessions.filter(is_closed))
            self.table.write(batch_id, sessions.filter(clock.isNull() | ~is_closed))

    def sessions(self) -> DataFrame:
        """Return all open and closed sessions as of the last committed batch."""
        committed_batches = range(self.table.next_batch)
        closed = self._closed.read(committed_batches).withColumn(
            "is_closed", F.lit(True)
        )
        return closed.union(
            self.table.read(committed_batches[-1:]).withColumn(
                "is_closed", F.lit(False)
            )
        )

    def result(self) -> DataFrame:
        """Return daily session counts, user counts and session duration in seconds."""
        return daily_session_totals(self.sessions())
