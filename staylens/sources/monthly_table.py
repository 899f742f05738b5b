"""Plain Parquet tables partitioned by month, so updates rewrite only the affected partitions."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources import files, schemas
from staylens.sources.key_filter import KeyFilter

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# By default a Spark task reads at most 32 files, and therefore at most 32 month partitions.
_MAX_OPEN_WRITERS = 32

Month = date | str | None


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers for the session to skip the partition sort.

    By default a task buffers all its rows uncompressed to sort them by month, spilling if needed.
    Open writers buffer only compressed rows. After `_MAX_OPEN_WRITERS` months, a task falls back to
    sorting its remaining rows, so outlier dates cannot open an unbounded number of files.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, _MAX_OPEN_WRITERS)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


class MonthlyTable:
    """A table partitioned by the date column `month_column`, readable by any Parquet tool."""

    def __init__(
        self, spark: SparkSession, path: str, schema: schemas.Schema, month_column: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.month_column = month_column

    def months_in(self, rows: DataFrame) -> list[Month]:
        """Return the distinct months in `rows`. Their low cardinality makes them safe to collect."""
        return [row[0] for row in rows.select(self.month_column).distinct().collect()]

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the whole table, or only the given months without listing other partitions."""
        paths = (
            [self.path] if months is None else [self._folder(month) for month in months]
        )
        existing_paths = [
            folder for folder in paths if files.exists(self.spark, folder)
        ]
        if not existing_paths:
            return schemas.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(schemas.to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*existing_paths).select(*self.schema)

    @property
    def note(self) -> dict:
        """The job metadata committed together with the latest `replace`."""
        return (self._journal.last() or {}).get("note", {})

    def write(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, discarding any `note` or pending change."""
        self._overwrite(self._gathered(rows), self.path, "static")

    def replace(
        self,
        rows: DataFrame,
        months: Collection[Month],
        note: dict | None = None,
        keep_files: bool = False,
    ) -> None:
        """Overwrite the partitions for `months` with `rows`, leaving other partitions unchanged.

        `rows` may be derived from this table. They are staged and journalled before any partition
        is modified, so `recover` can complete an interrupted write without data loss.
        `keep_files` skips the shuffle when `rows` is just a filter of the existing partitions.
        """
        if not months:
            return
        self._journal.append({"step": "staging", "note": self.note})
        self._overwrite(
            rows if keep_files else self._gathered(rows), self._staged, "static"
        )
        note = self.note if note is None else note
        self._journal.append(
            {"step": "publishing", "months": list(months), "note": note}
        )
        self._publish(months)
        self._finish(note)

    def recover(self) -> None:
        """Complete an interrupted `replace`. Call this before reading the table."""
        entry = self._journal.last() or {}
        if entry.get("step") == "publishing":
            self._publish(entry["months"])
        if entry.get("step"):
            self._finish(entry["note"])

    def _publish(self, months: Collection[Month]) -> None:
        staged_df = self.spark.read.schema(schemas.to_ddl(self.schema)).parquet(
            self._staged
        )
        self._overwrite(staged_df, self.path, "dynamic")
        empty_df = schemas.create_empty_df(self.spark, self.schema).drop(
            self.month_column
        )
        for month in months:
            if not files.exists(self.spark, self._folder(month, self._staged)):
                empty_df.write.mode("overwrite").parquet(self._folder(month))

    def _finish(self, note: dict) -> None:
        """Clear the staging table so no duplicate data remains under the table path."""
        self._journal.append({"step": "clearing", "note": note})
        self._overwrite(
            schemas.create_empty_df(self.spark, self.schema), self._staged, "static"
        )
        self._journal.append({"note": note})

    @property
    def _staged(self) -> str:
        return f"{self.path}/_staging/months"

    @property
    def _journal(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.path}/_journal")

    def _folder(self, month: Month, base_path: str | None = None) -> str:
        return (
            f"{base_path or self.path}/{self.month_column}={month or _NULL_PARTITION}"
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by month so the output file count scales with data size, not task count."""
        return rows.select(*self.schema).hint("rebalance", self.month_column)

    def _overwrite(
        self, rows: DataFrame, path: str, scope: str, *subpartition_columns: str
    ) -> None:
        writer = rows.select(*self.schema).write.option("partitionOverwriteMode", scope)
        writer.mode("overwrite").partitionBy(
            self.month_column, *subpartition_columns
        ).parquet(path)


class BatchExtent(NamedTuple):
    """All months and days covered by a batch, and its approximate row count."""

    months: Collection[Month]
    days: Collection[date]
    row_count: int


class DeduplicatedTable(MonthlyTable):
    """A monthly table that deduplicates by key, no matter how late a duplicate arrives.

    The table itself is the deduplication state. A batch is compared only with existing rows for
    the same days, and only those that pass a Bloom filter of its keys are shuffled. New rows are
    written to `batch=N` subpartitions, so replaying a batch overwrites only those.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        month_column: str,
        keys: Sequence[str],
        day_column: str | None = None,
    ):
        super().__init__(spark, path, {**schema, "batch": "bigint"}, month_column)
        self._keys = keys
        self._day_column = day_column or month_column

    def add(
        self, batch: int, rows: DataFrame, extent: BatchExtent | None = None
    ) -> DataFrame:
        """Insert one row per key not seen in an earlier batch, and return the inserted rows.

        The keys must include the month and the non-null day. Each non-key column takes its minimum
        value in the batch. Passing `extent` avoids an extra scan of `rows`.
        """
        months, days, row_count = extent or self._extent_of(rows)
        existing_keys = self.possible_copies(rows, months, days, row_count)
        existing_keys = existing_keys.filter(F.col("batch") < batch)
        value_columns = [name for name in self.schema if name not in self._keys]
        combined_df = rows.withColumn("batch", F.lit(batch)).unionByName(
            existing_keys, allowMissingColumns=True
        )
        deduped_df = combined_df.groupBy(*self._keys).agg(
            *[F.min(name).alias(name) for name in value_columns]
        )
        is_new = F.col("batch") == batch
        # Sort by day so later batches can skip Parquet row groups for unrelated days.
        sort_columns = dict.fromkeys((self.month_column, "batch", self._day_column))
        new_rows = self._gathered(deduped_df.filter(is_new)).sortWithinPartitions(
            *sort_columns
        )
        self._overwrite(new_rows, self.path, "dynamic", "batch")
        return self.read(months).filter(is_new)

    def _extent_of(self, rows: DataFrame) -> BatchExtent:
        days = rows.groupBy(
            self.month_column, F.col(self._day_column).alias("_day")
        ).count()
        months, days, row_counts = list(zip(*days.collect())) or ((), (), ())
        return BatchExtent(set(months), days, sum(row_counts))

    def possible_copies(
        self,
        rows: DataFrame,
        months: Collection[Month],
        days: Collection[date],
        row_count: int,
    ) -> DataFrame:
        """Return stored keys for `days` that may also occur in `rows`, with their batch IDs."""
        existing_months = [
            month for month in months if files.exists(self.spark, self._folder(month))
        ]
        existing_df = self.read(existing_months).filter(
            F.col(self._day_column).isin(*days)
        )
        # Rows in a new month have no stored duplicates, so omit their keys from the Bloom filter.
        month = F.col(self.month_column)
        candidate_df = rows.filter(month.isin(*existing_months) | month.isNull())
        bloom_filter = KeyFilter(candidate_df, F.xxhash64(*self._keys), row_count)
        return bloom_filter.split(existing_df.select(*self._keys, "batch"))[0]
