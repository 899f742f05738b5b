"""Read input tables from a data folder, each stored as `<name>.parquet` (a file or a folder).

The output folder of a CSV load can also be used as a data folder.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staylens.sources import files, schemas

# The CSV load's output folder for each input table, and the partition that holds accepted rows.
LOADED_TABLE_FOLDERS = {"app_users": "loaded_users", "app_events": "loaded_events"}
ACCEPTED = "accepted"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: schemas.Schema,
    source_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an input table and validate its schema before any transformations are applied."""
    path = f"{data_dir}/{name}.parquet"
    if name in LOADED_TABLE_FOLDERS and not files.exists(spark, path):
        accepted_path = f"{data_dir}/{LOADED_TABLE_FOLDERS[name]}/outcome={ACCEPTED}"
        path = accepted_path if files.exists(spark, accepted_path) else path
    df = spark.read.parquet(files.require_path(spark, path, f"input table {name}"))
    return schemas.enforce_schema(df, schema, name, source_columns)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users table, with one row per account."""
    return read_table(spark, data_dir, "app_users", schemas.USERS)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log."""
    return read_table(spark, data_dir, "app_events", schemas.EVENTS)


def read_users_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the users and events tables, the inputs to most metrics."""
    return users(spark, data_dir), events(spark, data_dir)


def read_received_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log, including the `received_at` arrival timestamp."""
    return read_table(spark, data_dir, "app_events", schemas.RECEIVED_EVENTS)


def user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user change feed."""
    return read_table(spark, data_dir, "user_updates", schemas.USER_UPDATES)


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the funnel definitions, with one row per qualifying condition for each stage."""
    return read_table(spark, data_dir, "funnel_stages", schemas.FUNNEL_STAGES)
