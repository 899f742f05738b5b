"""Fault-tolerant Parquet tables with atomic, idempotent batch writes.

Each batch has its own directory and is committed only once its journal entry exists. An interrupted
batch is therefore invisible to readers and overwritten on retry, while a committed one is skipped.
The entry also stores the job's progress, so data and progress are committed together.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.sources import files, schemas

# A superseded batch stays readable for this many more batches before its directory is reused.
_GRACE_BATCHES = 4


class BatchTable:
    """An append-only, single-writer table whose batch IDs start at 0."""

    # Maximum number of live batches; None retains all batches.
    max_live: int | None = None

    def __init__(self, spark: SparkSession, path: str, schema: schemas.Schema):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._journal = files.Journal(spark, f"{path}/_journal")

    @property
    def next_batch(self) -> int:
        """The ID of the next batch to commit."""
        return len(self._journal)

    @property
    def progress(self) -> dict:
        """The progress metadata committed with the latest batch."""
        return (self._journal.last() or {}).get("progress", {})

    def read(self, batches: range | None = None) -> DataFrame:
        """Read the given committed batches, or all live batches by default."""
        return self._versions(self._live() if batches is None else batches).drop(
            "batch"
        )

    def write(
        self,
        batch: int,
        rows: DataFrame,
        before_commit: Callable | None = None,
        **progress,
    ) -> None:
        """Write and commit `rows` under the ID `batch`, unless that batch is already committed.

        `before_commit` is called after the rows are written. If it raises, nothing is committed.
        """
        live_batches = self._live()
        if batch < live_batches.stop:
            return
        if batch > live_batches.stop:
            raise ValueError(
                f"{self.path} expects batch {live_batches.stop}, not batch {batch}"
            )
        rows = rows.select(*self.schema, F.lit(batch).alias("batch"))
        first_live_batch = live_batches.start
        if self.max_live is not None and len(live_batches) >= self.max_live:
            rows = self._superseding(rows, live_batches)
            first_live_batch = batch
        rows.write.mode("overwrite").parquet(self._folder(batch))
        if before_commit:
            before_commit()
        entry = {
            "batch": batch,
            "first_live_batch": first_live_batch,
            "progress": progress,
        }
        self._journal.write(batch, entry)

    def _superseding(self, rows: DataFrame, live_batches: range) -> DataFrame:
        """Return the rows to write when a new batch replaces all live batches."""
        return rows

    def _live(self) -> range:
        entry = self._journal.last()
        return (
            range(entry["first_live_batch"], entry["batch"] + 1) if entry else range(0)
        )

    def _folder(self, batch: int) -> str:
        slot = (
            batch
            if self.max_live is None
            else batch % (self.max_live + 1 + _GRACE_BATCHES)
        )
        return f"{self.path}/slot-{slot}"

    def _versions(self, batches: range) -> DataFrame:
        schema = {**self.schema, "batch": "int"}
        if not batches:
            return schemas.create_empty_df(self.spark, schema)
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            *map(self._folder, batches)
        )


class SnapshotTable(BatchTable):
    """A table that is fully overwritten by each batch."""

    max_live = 1


class UpsertTable(BatchTable):
    """A merge-on-read table with one row per key, where each batch stores only changed rows.

    Rows are deduplicated by key, keeping the highest `newest_by` values and breaking ties by the
    latest batch. Every `max_live` batches the table is compacted into a single batch, so a reader
    never has to merge more than that many versions of a key.
    """

    max_live = 24

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self._newest_by = (*newest_by, "batch")

    def read(self, batches: range | None = None) -> DataFrame:
        """Return the latest row per key from the given batches, or all live batches by default."""
        batches = self._live() if batches is None else batches
        versions = self._versions(batches)
        return (self._winners(versions) if len(batches) > 1 else versions).drop("batch")

    def _superseding(self, rows: DataFrame, live_batches: range) -> DataFrame:
        return self._winners(self._versions(live_batches).unionByName(rows))

    def _winners(self, versions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, self._newest_by)
        )
        ranked = versions.withColumn("_rank", F.row_number().over(newest_first))
        return ranked.filter(F.col("_rank") == 1).drop("_rank")
