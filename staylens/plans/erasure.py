"""Physically remove deleted users from stored copies of the users and events tables."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import month_start
from staylens.functions.rates import zero_if_null
from staylens.operators.accounts import get_deleted_users
from staylens.operators.shaping import union_by_name
from staylens.sources import files, schemas
from staylens.sources.lookup import Lookup
from staylens.sources.monthly_table import MonthlyTable, unsorted_writes
from staylens.sources.scratch import run_concurrently, temporary_tables

_ERASURE_COUNTS_TYPE = (
    "array<struct<event_month: date, rows_erased: bigint, users_erased: bigint>>"
)


class ErasableStore:
    """Stores users by signup month and events by event month. Source tables are never modified."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._spark = spark
        user_schema = {**schemas.USERS, "cohort_month": "date"}
        event_schema = {**schemas.RECEIVED_EVENTS, "event_month": "date"}
        self.users = MonthlyTable(
            spark, f"{store_dir}/stored_users", user_schema, "cohort_month"
        )
        self.events = MonthlyTable(
            spark, f"{store_dir}/stored_events", event_schema, "event_month"
        )

    def load(self, users: DataFrame, events: DataFrame) -> None:
        """Copy the users and events tables into the store."""
        write_tasks = [
            lambda: self.users.write(
                users.withColumn("cohort_month", month_start("signup_date"))
            ),
            lambda: self.events.write(
                events.withColumn("event_month", month_start("event_time"))
            ),
        ]
        with unsorted_writes(self._spark):
            run_concurrently(self._spark, write_tasks)

    @temporary_tables()
    def erase(self, updates: DataFrame) -> DataFrame:
        """Erase all rows of users whose final state in the change feed is deleted.

        Only affected month partitions are rewritten, so a rerun modifies no files. Returns counts
        per event month covering all erasures since the store was loaded, including interrupted runs.
        """
        for table in (self.users, self.events):
            files.require_path(self._spark, table.path, "stored copy")
        deleted_users = Lookup(get_deleted_users(updates))
        erase_tasks = [
            lambda: _erase_users(self.users, deleted_users),
            lambda: _erase_users(self.events, deleted_users),
        ]
        with unsorted_writes(self._spark):
            run_concurrently(self._spark, erase_tasks)
        recorded_erasures = F.from_json(
            F.lit(json.dumps(self.events.note.get("losses", []))), _ERASURE_COUNTS_TYPE
        )
        erasure_counts = self._spark.range(1).select(F.inline(recorded_erasures))
        remaining_counts = (
            self.events.read()
            .groupBy("event_month")
            .agg(F.count("*").alias("rows_kept"))
        )
        count_columns = ("rows_kept", "rows_erased", "users_erased")
        by_month = union_by_name(remaining_counts, erasure_counts).groupBy(
            "event_month"
        )
        return by_month.agg(
            *[zero_if_null(F.sum(name)).alias(name) for name in count_columns]
        )


def _erase_users(table: MonthlyTable, deleted_users: Lookup) -> None:
    """Rewrite affected partitions without the deleted users and record monthly erasure counts."""
    table.recover()
    month_col = table.month_column
    rows_to_erase = deleted_users.join_to(table.read(), ["user_id"], "left_semi")
    by_month = rows_to_erase.groupBy(F.col(month_col).cast("string"))
    matched_counts = by_month.agg(F.count("*"), F.count_distinct("user_id")).collect()
    erasure_counts = {entry[month_col]: entry for entry in table.note.get("losses", [])}
    for month, row_count, user_count in matched_counts:
        entry = erasure_counts.setdefault(
            month, {month_col: month, "rows_erased": 0, "users_erased": 0}
        )
        entry["rows_erased"] += row_count
        entry["users_erased"] += user_count
    affected_months = [month for month, _, _ in matched_counts]
    remaining_rows = deleted_users.join_to(
        table.read(affected_months), ["user_id"], "left_anti"
    )
    table.replace(
        remaining_rows,
        affected_months,
        {"losses": list(erasure_counts.values())},
        keep_files=True,
    )
