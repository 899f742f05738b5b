"""Queries that load the raw exports and build the dashboard tables and KPIs."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import kpis
from staylens.plans import csv_load, dashboard, handoff
from staylens.plans.dashboard_refresh import (
    IncrementalDashboard,
    snapshot_key_metrics,
    compare_key_metrics,
)
from staylens.plans.engagement_store import get_latest_arrival_month
from staylens.plans.sql_views import MONTHLY_OVERVIEW_SQL, register_views
from staylens.sources import csv_lines, tables
from staylens.sources.deliveries import compute_range_bounds, filter_received_between
from staylens.sources.extracts import write_extract
from staylens.sources.scratch import create_scratch_folder


def _load_core_reports(spark: SparkSession, data_dir: str) -> kpis.CoreReports:
    return kpis.CoreReports.of(*tables.read_users_and_events(spark, data_dir))


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user exports and return the validation result for each line."""
    lines = csv_lines.read_user_lines(spark, data_dir)
    return csv_load.load_users(lines, create_scratch_folder(spark, "users")).verdicts


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event exports and return the validation result for each line."""
    lines = csv_lines.read_event_lines(spark, data_dir)
    return csv_load.load_events(lines, create_scratch_folder(spark, "events")).verdicts


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw exports to published CSV tables and return the summary row."""
    return dashboard.csv_to_dashboard(
        spark, data_dir, create_scratch_folder(spark, "dashboard")
    )


def export_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven dashboard tables and return their row counts and control totals."""
    users, events = tables.read_users_and_events(spark, data_dir)
    return dashboard.export_metrics(
        users, events, create_scratch_folder(spark, "metrics")
    )


def dashboard_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten CSV files that the dashboard imports and return their manifest."""
    users, events = tables.read_users_and_events(spark, data_dir)
    return handoff.dashboard_handoff(
        users, events, create_scratch_folder(spark, "handoff")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dashboard metrics at the start of the latest month and after incremental refreshes."""
    events = tables.read_received_events(spark, data_dir)
    updates = tables.user_updates(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "refresh")
    job = IncrementalDashboard(
        spark, f"{scratch_dir}/store", f"{scratch_dir}/published", "parquet"
    )
    job.start_from(tables.users(spark, data_dir))
    cutoff = datetime.combine(get_latest_arrival_month(events) or date.min, time())
    baseline = snapshot_key_metrics(job.refresh(events, updates, before=cutoff))
    batch_bounds = compute_range_bounds(
        filter_received_between(events, cutoff, None), "received_at", 2
    )
    job.refresh(events, updates, before=min(batch_bounds, default=cutoff))
    return compare_key_metrics(
        baseline, snapshot_key_metrics(job.refresh(events, updates))
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight top-level KPIs as a single row."""
    return kpis.kpi_summary(_load_core_reports(spark, data_dir))


def insight_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the metrics used in the insights report."""
    facts = kpis.insight_facts(_load_core_reports(spark, data_dir))
    return write_extract(facts, create_scratch_folder(spark, "facts"), "insight_facts")


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures from the CSV tables as a BI tool would load them."""
    reports = _load_core_reports(spark, data_dir).materialized()
    output_dir = create_scratch_folder(spark, "measures")
    required_tables = {
        "dashboard_summary": kpis.kpi_summary(reports),
        "cohort_retention": reports.retention,
    }
    dashboard.publish(spark, required_tables, output_dir, "csv")
    return dashboard.read_measures(spark, output_dir)


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the inputs and core reports as views and run the monthly overview query."""
    register_views(
        tables.users(spark, data_dir), tables.read_received_events(spark, data_dir)
    )
    return spark.sql(MONTHLY_OVERVIEW_SQL)
