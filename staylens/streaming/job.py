"""Shared infrastructure for streaming jobs: event source, checkpointing and historical replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.sources import files, schemas
from staylens.sources.batch_table import BatchTable
from staylens.sources.deliveries import split_by_arrival
from staylens.sources.scratch import run_concurrently, get_checkpoint_folder
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Maximum difference between arrival time and event time, in either direction, for an on-time row.
ALLOWED_LATENESS = timedelta(hours=72)
# Extra time a session stays open for rows that the source delivers out of arrival order.
MAX_OUT_OF_ORDERNESS = timedelta(hours=24)
# Approximate input size of each micro-batch when processing a backlog of live event files.
BATCH_BYTES = 16 * 1024**3
_PARTITION_BYTES = 32 * 1024 * 1024


def is_on_time() -> Column:
    """Return whether a row arrived within `ALLOWED_LATENESS` of its event time."""
    return F.abs(F.col("received_at") - F.col("event_time")) <= F.lit(ALLOWED_LATENESS)


def read_event_stream(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read an event stream from the Parquet files in a folder and its subfolders."""
    files.require_path(spark, folder, "event inbox")
    reader = spark.readStream.schema(schemas.to_ddl(schemas.RECEIVED_EVENTS))
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(folder, recursiveFileLookup=True)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row only in the micro-batch where it first appears.

    The state store has one entry per distinct row, so batch cost does not grow with history.
    Each Arrow batch is deduplicated before the shuffle to avoid skew from high-volume accounts.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def get_observed_metrics(observation: Observation) -> dict:
    """Return a completed action's metrics, or `{}` if Spark pruned the observed plan as empty."""
    # In that case Spark reports a row with no fields, which makes `Observation.get` fail.
    return observation.get if observation._jo.getRow().size() else {}


def _create_sized_session(spark: SparkSession, log_bytes: int) -> SparkSession:
    """Create a session with `spark`'s config, capping shuffle partitions by cores and log size.

    Spark fixes the number of state partitions on the first run and saves each one in every batch.
    Adaptive execution cannot coalesce them, so excess partitions would slow the job permanently.
    """
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    config_key = "spark.sql.shuffle.partitions"
    max_partitions = max(
        spark.sparkContext.defaultParallelism, log_bytes // _PARTITION_BYTES
    )
    session.conf.set(config_key, min(int(spark.conf.get(config_key)), max_partitions))
    return session


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    A job commits its `table` last in each micro-batch, and all its other writes are idempotent.
    On restart Spark replays the unfinished micro-batch, so no row is lost or duplicated.
    """

    # Schema of the event columns that the job requires.
    reads = schemas.RECEIVED_EVENTS
    output_mode = "append"
    table: BatchTable

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        self.spark = spark
        self.folder = folder
        self.vocabulary = vocabulary
        self.open_tables()

    @abstractmethod
    def open_tables(self) -> None:
        """Initialize `table` and any other tables the job stores."""

    def transform(self, events: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Spark manages any state."""
        return events

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of `transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its stored tables."""

    def needed_columns(self, events: DataFrame) -> DataFrame:
        """Validate the input schema and select the columns that the job requires."""
        return schemas.enforce_schema(events, self.reads, "events").select(*self.reads)

    def start(self, events: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job on any event stream, with a trigger such as `processingTime`."""
        checkpoint_path = f"{self.folder}/checkpoint"
        if self.table.next_batch > 0:
            files.require_path(
                self.spark, checkpoint_path, "checkpoint of the stored tables"
            )
        updates = self.transform(self.needed_columns(events))
        writer = updates.writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", checkpoint_path)
        return [writer.foreachBatch(self._store_once).trigger(**trigger).start()]

    def catch_up(self, input_folder: str) -> None:
        """Process all files added to `input_folder` since the last run, then stop."""
        self._work_off(read_event_stream(self.spark, input_folder))

    def _work_off(self, events: DataFrame) -> None:
        queries = self.start(events, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(self, events: DataFrame, steps: int = 3) -> DataFrame:
        """Backfill a new job by streaming historical events through it in arrival order.

        The events are staged in a temporary input folder in `steps` chunks. The job can then resume
        from the live input folder.
        """
        chunks = [
            self.needed_columns(chunk)
            for chunk in split_by_arrival(events, "received_at", steps)
        ]
        with files.working_folder(
            self.spark, get_checkpoint_folder(self.spark)
        ) as folder:
            writes = [
                partial(chunk.write.parquet, f"{folder}/{i}")
                for i, chunk in enumerate(chunks)
            ]
            run_concurrently(self.spark, writes)
            session = _create_sized_session(
                self.spark, files.size_in_bytes(self.spark, folder)
            )
            for index in range(len(chunks)):
                files.move(self.spark, f"{folder}/{index}", f"{folder}/inbox/{index}")
                # Files within a chunk are unordered, so process each chunk as one micro-batch.
                self._work_off(
                    read_event_stream(session, f"{folder}/inbox", batch_bytes=None)
                )
        return self.result()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        expected_batch_id = self.table.next_batch
        if batch_id == expected_batch_id:
            self.store(batch_df, batch_id)
        elif batch_id == expected_batch_id - 1:
            # Committed before the restart, but Spark saves its state only if the rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"The checkpoint in {self.folder} does not belong to its tables"
            )
