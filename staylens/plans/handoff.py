"""Publish the dashboard's input tables as CSV files with stable paths.

A BI tool saves the path of each file it reads, so randomly named part files would break it on
every run. Files are written to a staging directory, validated, and then moved to their final paths.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.rates import zero_if_null
from staylens.operators import activity, cohorts, kpis
from staylens.operators.engagement import is_active_month
from staylens.operators.shaping import union_by_name
from staylens.plans import dashboard
from staylens.plans.dashboard import Tables
from staylens.sources import extracts, files, schemas
from staylens.sources.scratch import run_concurrently, temporary_tables
from staylens.vocabulary import DEFAULT_VOCABULARY, SEGMENTS, Vocabulary

# Pairs of tables that aggregate the same data, so their control totals must match.
_RECONCILIATION_PAIRS = (
    ("activity_calendar", "daily_active_users"),
    ("segment_retention", "cohort_retention"),
)


class InconsistentTablesError(ValueError):
    """Raised when the handoff tables fail a consistency check, before any of them is published."""


def build_handoff_tables(
    users: DataFrame, events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> Tables:
    """Build the seven dashboard tables plus calendar, new users and segment retention in one scan."""
    users = schemas.enforce_schema(
        users, schemas.drop_columns(schemas.USERS, "signup_month"), "users"
    )
    user_months = kpis.build_user_month_summary(events, vocabulary)
    reports = kpis.CoreReports.from_ledger(
        users, user_months, vocabulary
    ).materialized()
    new_users = cohorts.monthly_new_users(users, ["channel"])
    segment_retention = cohorts.retention_from_activity(
        users, user_months.filter(is_active_month()), SEGMENTS
    )
    return {
        **dashboard.build_metric_tables(reports),
        "activity_calendar": activity.to_activity_calendar(reports.daily).orderBy(
            "calendar_date"
        ),
        "monthly_new_users": new_users.orderBy("signup_month", "channel"),
        "segment_retention": segment_retention.orderBy(
            *SEGMENTS, "cohort_month", cohorts.OFFSET_COLUMN
        ),
    }


def build_file_manifest(tables: Tables) -> DataFrame:
    """Return the row count, null count and control total for each file."""

    def build_manifest_row(name: str, table: DataFrame) -> DataFrame:
        return table.agg(
            F.lit(f"{name}.csv").alias("file_name"),
            F.count("*").alias("row_count"),
            sum(F.count("*") - F.count(column) for column in table.columns).alias(
                "null_cells"
            ),
            zero_if_null(F.sum(dashboard.control_value(name, table))).alias(
                "control_total"
            ),
        )

    return union_by_name(
        *[build_manifest_row(name, table) for name, table in tables.items()]
    )


def check_consistency(tables: Tables) -> None:
    """Raise if the calendar is missing an active day or month, or if paired control totals differ."""
    calendar = tables["activity_calendar"]

    def find_missing_periods(
        name: str, period_col: str, calendar_col: str
    ) -> DataFrame:
        missing = tables[name].join(
            calendar, F.col(period_col) == F.col(calendar_col), "left_anti"
        )
        return missing.select(
            F.concat(F.lit("the calendar lacks "), period_col, F.lit(f" of {name}"))
        )

    def find_total_mismatch(left_name: str, right_name: str) -> DataFrame:
        totals = dashboard.build_manifest(
            {name: tables[name] for name in (left_name, right_name)}
        )
        difference = totals.agg(
            (F.max("control_total") - F.min("control_total")).alias("gap")
        )
        return difference.filter("gap > 0").select(
            F.lit(f"the totals of {left_name} and {right_name} differ")
        )

    checks = [
        find_missing_periods("daily_active_users", "activity_date", "calendar_date"),
        find_missing_periods(
            "monthly_active_users", "activity_month", "calendar_month"
        ),
        *[find_total_mismatch(*pair) for pair in _RECONCILIATION_PAIRS],
    ]
    if failures := union_by_name(*[check.toDF("fault") for check in checks]).collect():
        raise InconsistentTablesError("; ".join(sorted(row.fault for row in failures)))


def publish_files(tables: Tables, output_dir: str) -> DataFrame:
    """Write each table to `<name>.csv` in `output_dir` and return the file manifest.

    If validation fails, existing files are left unchanged. Each file is replaced atomically, and
    `dashboard.is_complete` is false from the first replacement to the last.
    """
    spark = next(iter(tables.values())).sparkSession
    staging_dir = files.TemporaryFolder(spark, output_dir, "_draft")
    try:
        write_tasks = [
            partial(
                extracts.write_extract, table.coalesce(1), staging_dir.path, name, "csv"
            )
            for name, table in tables.items()
        ]
        check_consistency(dict(zip(tables, run_concurrently(spark, write_tasks))))
        with dashboard.publishing(
            spark, output_dir, format="csv files", tables=list(tables)
        ):
            for name in tables:
                (part_file,) = files.list_paths_with_suffix(
                    spark, f"{staging_dir.path}/{name}", ".csv"
                )
                files.put_in_place(spark, part_file, f"{output_dir}/{name}.csv")
    finally:
        staging_dir.release()
    return build_file_manifest(
        {
            name: extracts.read_extract(
                spark, output_dir, f"{name}.csv", table.schema, "csv"
            )
            for name, table in tables.items()
        }
    )


@temporary_tables()
def dashboard_handoff(
    users: DataFrame,
    events: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Publish the ten dashboard CSV files and return a manifest built by reading them back."""
    return publish_files(build_handoff_tables(users, events, vocabulary), output_dir)
