"""Publish the retention dashboard tables.

Each table is written to a subdirectory of the same name in the output directory, overwriting the
previous run. A journal in the output directory records whether the latest run completed.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.rates import zero_if_null
from staylens.operators import cohorts, funnel, kpis
from staylens.operators.shaping import union_by_name
from staylens.plans import csv_load
from staylens.sources import csv_lines, extracts, files
from staylens.sources.scratch import run_concurrently, temporary_tables
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_LOGGER = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

SUMMARY_SCHEMA = (
    "total_users bigint, latest_dau bigint, latest_mau bigint, latest_dau_mau_stickiness double, "
    "average_month_1_retention double, average_month_3_retention double, "
    "latest_month_churn_rate double, first_key_action_conversion double"
)
RETENTION_SCHEMA = (
    "cohort_month date, months_since_signup int, cohort_users bigint, active_users bigint, "
    "retention_rate double"
)

# The column summed for each table's control total, which lets consumers verify a complete load.
_CONTROL_COLUMNS = {
    "daily_active_users": "dau",
    "monthly_active_users": "mau",
    "cohort_retention": "active_users",
    "churn_summary": "churned_users",
    "dropoff_funnel": "users",
    "dashboard_summary": "total_users",
    "activity_calendar": "dau",
    "monthly_new_users": "new_users",
    "segment_retention": "active_users",
}


class RejectedLinesError(ValueError):
    """Raised before publishing when input lines are rejected in strict mode."""


def build_metric_tables(reports: kpis.CoreReports) -> dict[str, DataFrame]:
    """Return the seven dashboard tables by name, each sorted for display."""
    churn = reports.churn.orderBy("activity_month")
    matrix = cohorts.retention_matrix(reports.retention)
    return {
        "daily_active_users": reports.daily.orderBy("activity_date"),
        "monthly_active_users": churn.select(
            "activity_month", F.col("active_users").alias("mau")
        ),
        "cohort_retention": reports.retention.orderBy(
            "cohort_month", cohorts.OFFSET_COLUMN
        ),
        "cohort_retention_matrix": matrix.orderBy("cohort_month"),
        "churn_summary": churn,
        "dropoff_funnel": funnel.sort_funnel_total_first(reports.funnel),
        "dashboard_summary": kpis.kpi_summary(reports),
    }


def _get_run_journal(spark: SparkSession, output_dir: str) -> files.Journal:
    return files.Journal(spark, f"{output_dir}/_journal")


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the latest run wrote all of its tables to `output_dir`."""
    return (_get_run_journal(spark, output_dir).last() or {}).get("state") == "complete"


@contextmanager
def publishing(spark: SparkSession, output_dir: str, **details) -> Iterator[None]:
    """Mark `output_dir` as incomplete until the block exits successfully."""
    journal = _get_run_journal(spark, output_dir)
    journal.append({"state": "writing"})
    yield
    journal.append({"state": "complete", **details})


def publish(
    spark: SparkSession, tables: Tables, output_dir: str, file_format: str
) -> Tables:
    """Write the tables in one journaled run and return them as read back from `output_dir`."""
    write_tasks = [
        partial(extracts.write_extract, table, output_dir, name, file_format)
        for name, table in tables.items()
    ]
    with publishing(spark, output_dir, format=file_format, tables=list(tables)):
        return dict(zip(tables, run_concurrently(spark, write_tasks)))


def control_value(name: str, table: DataFrame) -> Column:
    """Return an expression for each row's contribution to the table's control total."""
    if name in _CONTROL_COLUMNS:
        return F.col(_CONTROL_COLUMNS[name])
    rate_columns = [column for column in table.columns if column.startswith("month_")]
    return F.size(F.array_compact(F.array(*rate_columns)))


def build_manifest(tables: Tables) -> DataFrame:
    """Return each table's row count and control total (the non-null cell count for the matrix)."""
    return union_by_name(
        *[
            table.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                zero_if_null(F.sum(control_value(name, table))).alias("control_total"),
            )
            for name, table in tables.items()
        ]
    )


@temporary_tables()
def export_metrics(
    users: DataFrame,
    events: DataFrame,
    output_dir: str,
    file_format: str = "csv",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Publish the seven dashboard tables from typed inputs and return their manifest."""
    extracts.validate_format(file_format)
    reports = kpis.CoreReports.of(users, events, vocabulary).materialized()
    return build_manifest(
        publish(
            users.sparkSession, build_metric_tables(reports), output_dir, file_format
        )
    )


def _format_rejection_summary(**exports: csv_load.LoadedExport) -> str:
    """Format a message with rejected line counts by export and rejection reason."""
    quarantined_dfs = [
        exports[name].quarantined.withColumn("export", F.lit(name)) for name in exports
    ]
    counts = sorted(
        union_by_name(*quarantined_dfs).groupBy("export", "status").count().collect()
    )
    return ", ".join(
        f"{count} {status} in {export}" for export, status, count in counts
    )


@temporary_tables()
def csv_to_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline from raw CSV exports to the seven CSV tables and `insight_facts`.

    Rejected lines are quarantined alongside the typed inputs and excluded from all metrics. Their
    counts are logged as a warning; with `strict`, any rejected line fails the run before it
    publishes. Returns the published summary row.
    """
    for export_names in (csv_lines.USER_EXPORT_NAMES, csv_lines.EVENT_EXPORT_NAMES):
        csv_lines.find_export(spark, input_dir, export_names)
    load_tasks = [
        partial(
            csv_load.load_users, csv_lines.read_user_lines(spark, input_dir), output_dir
        ),
        partial(
            csv_load.load_events,
            csv_lines.read_event_lines(spark, input_dir),
            output_dir,
        ),
    ]
    users, events = run_concurrently(spark, load_tasks)
    report_tasks = [
        lambda: kpis.CoreReports.of(
            users.accepted, events.accepted, vocabulary
        ).materialized(),
        lambda: _format_rejection_summary(users=users, events=events),
    ]
    reports, rejection_summary = run_concurrently(spark, report_tasks)
    if rejection_summary and strict:
        raise RejectedLinesError(f"Rejected lines: {rejection_summary}")
    if rejection_summary:
        _LOGGER.warning("Rejected lines: %s", rejection_summary)
    tables = {
        **build_metric_tables(reports),
        "insight_facts": kpis.insight_facts(reports),
    }
    return publish(spark, tables, output_dir, "csv")["dashboard_summary"]


def read_measures(
    spark: SparkSession, output_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Compute the dashboard's headline measures using only the published tables."""
    if not is_complete(spark, output_dir):
        raise FileNotFoundError(
            f"{output_dir} holds no complete set of dashboard tables"
        )

    def read_table(name: str, schema: str) -> DataFrame:
        return extracts.read_extract(spark, output_dir, name, schema, file_format)

    summary = read_table("dashboard_summary", SUMMARY_SCHEMA)
    return kpis.dashboard_measures(
        summary, read_table("cohort_retention", RETENTION_SCHEMA)
    )
