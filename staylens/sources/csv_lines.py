"""Read CSV exports as numbered lines so each line can be validated and traced to its source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.sources import files, schemas
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize

# An export is either raw CSV (a file or a folder of files) or a Parquet table of its lines.
USER_EXPORT_NAMES = ("users.csv", "user_csv_lines.parquet")
EVENT_EXPORT_NAMES = ("events.csv", "event_csv_lines.parquet")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as numbered lines, with files numbered from 1 in name order.

    Large files are read in parallel splits. Line offsets are computed from one summary row per
    split, so only those rows need a global sort.
    """
    raw_lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            ),
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
            F.col("_metadata.file_block_start").alias("offset"),
        )
    )
    split_stats = raw_lines.groupBy("file", "offset", "split", "task").agg(
        F.min("position").alias("first"), F.count("*").alias("lines")
    )
    file_window = Window.partitionBy("file").orderBy("offset")
    preceding_line_count = F.sum("lines").over(file_window) - F.col("lines")
    split_offsets = split_stats.select(
        "split",
        "task",
        F.dense_rank().over(Window.orderBy("file")).cast("long").alias("file_id"),
        (preceding_line_count + 1 - F.col("first")).alias("shift"),
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return (
        Lookup(split_offsets)
        .join_to(raw_lines, ["split", "task"])
        .select("file_id", line_no, "line_text")
    )


def find_export(
    spark: SparkSession, input_dir: str, candidates: tuple[str, str]
) -> str:
    """Return the first candidate export name that exists in `input_dir`."""
    for name in candidates:
        if files.exists(spark, f"{input_dir}/{name}"):
            return name
    raise FileNotFoundError(
        f"Missing input: {input_dir} has neither {' nor '.join(candidates)}"
    )


def _read_export_lines(
    spark: SparkSession, input_dir: str, candidates: tuple[str, str]
) -> DataFrame:
    name = find_export(spark, input_dir, candidates)
    if name.endswith(".csv"):
        return read_numbered_lines(spark, f"{input_dir}/{name}")
    return schemas.enforce_schema(
        spark.read.parquet(f"{input_dir}/{name}"), schemas.CSV_LINES, name
    )


def read_user_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the user export as numbered lines."""
    return _read_export_lines(spark, input_dir, USER_EXPORT_NAMES)


def read_event_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the event export as numbered lines."""
    return _read_export_lines(spark, input_dir, EVENT_EXPORT_NAMES)
