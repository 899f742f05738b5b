"""Run the queries and jobs from the command line."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import csv_load, dashboard, handoff
from staylens.plans.activity_refresh import ActivityTable
from staylens.plans.dashboard_refresh import IncrementalDashboard
from staylens.plans.engagement_store import EngagementStore
from staylens.plans.erasure import ErasableStore
from staylens.plans.sql_views import register_views
from staylens.plans.user_merge import UserTable
from staylens.queries.catalog import get_all_queries
from staylens.session import build_session
from staylens.sources import csv_lines, extracts, tables
from staylens.sources.schemas import SchemaError
from staylens.streaming.ingest import EventIngest
from staylens.streaming.job import read_event_stream
from staylens.streaming.lifecycle import (
    InactivityAlerts,
    OnboardingNudges,
    UserMilestones,
)
from staylens.streaming.metrics import CohortRetention, DailyActiveUsers, MonthlyChurn
from staylens.streaming.sessions import Sessions
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

STREAM_JOBS = {
    "event-ingest": EventIngest,
    "daily-active-users": DailyActiveUsers,
    "monthly-churn": MonthlyChurn,
    "cohort-retention": CohortRetention,
    "user-milestones": UserMilestones,
    "onboarding-nudges": OnboardingNudges,
    "inactivity-alerts": InactivityAlerts,
    "sessions": Sessions,
}
_INPUT_ERRORS = (
    FileNotFoundError,
    SchemaError,
    dashboard.RejectedLinesError,
    handoff.InconsistentTablesError,
)


def _run_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the dashboard tables and report figures from raw CSV exports."""
    dirs = args.input_dir, args.output_dir
    return dashboard.csv_to_dashboard(spark, *dirs, args.vocabulary, args.strict)


def _run_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard tables from typed inputs."""
    users, events = tables.read_users_and_events(spark, args.data_dir)
    return dashboard.export_metrics(
        users, events, args.output_dir, args.format, args.vocabulary
    )


def _run_handoff(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish all dashboard inputs as ten CSV files with fixed names."""
    users, events = tables.read_users_and_events(spark, args.data_dir)
    return handoff.dashboard_handoff(users, events, args.output_dir, args.vocabulary)


def _refresh_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally refresh the dashboard tables from new events and account changes."""
    job = IncrementalDashboard(
        spark, args.store_dir, args.output_dir, args.format, args.vocabulary
    )
    job.start_from(tables.users(spark, args.data_dir))
    events = tables.read_received_events(spark, args.data_dir)
    return dashboard.build_manifest(
        job.refresh(events, tables.user_updates(spark, args.data_dir))
    )


def _show_measures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the headline measures of published dashboard tables."""
    return dashboard.read_measures(spark, args.output_dir, args.format)


def _load_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the user exports into a typed table and quarantine invalid lines."""
    result = csv_load.load_users(
        csv_lines.read_user_lines(spark, args.input_dir), args.output_dir
    )
    return result.verdicts.groupBy("status").count()


def _load_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the event exports into a typed table and quarantine invalid lines."""
    result = csv_load.load_events(
        csv_lines.read_event_lines(spark, args.input_dir), args.output_dir
    )
    return result.verdicts.groupBy("status").count()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query and write its full result if --output is set."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.output is None:
        return result
    return extracts.write_extract(result, args.output, args.name, args.format)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the input tables and the four core reports."""
    register_views(*tables.read_users_and_events(spark, args.data_dir), args.vocabulary)
    return spark.sql(args.statement)


def _refresh_activity(spark: SparkSession, args: Namespace) -> None:
    """Merge newly arrived events into the stored user-month table."""
    table = ActivityTable(spark, args.store_dir, args.vocabulary)
    table.refresh(tables.read_received_events(spark, args.data_dir), args.until)
    print(f"Loaded through {table.loaded_through}")


def _store_engagement(spark: SparkSession, args: Namespace) -> None:
    """Store all engagement events, partitioned by month."""
    store = EngagementStore(spark, args.store_dir, args.vocabulary)
    store.load(tables.events(spark, args.data_dir))


def _rebuild_month(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one month of the stored engagement events to include late-arriving rows."""
    store = EngagementStore(spark, args.store_dir, args.vocabulary)
    store.rebuild_month(tables.events(spark, args.data_dir), args.month)


def _merge_users(spark: SparkSession, args: Namespace) -> None:
    """Merge the change feed into the stored users table, initializing the table if needed."""
    table = UserTable(spark, args.store_dir)
    table.start_from(tables.users(spark, args.data_dir))
    table.merge(tables.user_updates(spark, args.data_dir))


def _store_copies(spark: SparkSession, args: Namespace) -> None:
    """Copy the users and the event log into a store that supports account erasure."""
    users = tables.users(spark, args.data_dir)
    events = tables.read_received_events(spark, args.data_dir)
    ErasableStore(spark, args.store_dir).load(users, events)


def _erase_deleted_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase accounts marked as deleted in the change feed from the stored copies."""
    report = ErasableStore(spark, args.store_dir).erase(
        tables.user_updates(spark, args.data_dir)
    )
    return report.orderBy("event_month")


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on an inbox until it has caught up, or indefinitely with --every."""
    job_cls = STREAM_JOBS[args.job]
    users_or_spark = (
        tables.users(spark, args.users_from) if job_cls is CohortRetention else spark
    )
    job = job_cls(users_or_spark, args.store_dir, args.vocabulary)
    if args.every is None:
        job.catch_up(args.inbox_dir)
    else:
        job.start(read_event_stream(spark, args.inbox_dir), processingTime=args.every)
        spark.streams.awaitAnyTermination()
    return job.result()


def vocabulary(text: str) -> Vocabulary:
    """Parse a `Vocabulary` from a JSON object containing any subset of its fields."""
    return Vocabulary(**json.loads(text))


def month(text: str) -> date:
    """Parse a yyyy-MM string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


_ARGUMENTS = {
    "input_dir": {
        "help": "folder with users.csv and events.csv, or their tables of lines"
    },
    "data_dir": {"help": "folder with the input tables, such as app_events.parquet"},
    "output_dir": {"help": "folder of the published tables"},
    "store_dir": {"help": "folder in which the job keeps its tables"},
    "inbox_dir": {"help": "folder in which Parquet files of events land"},
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "a query shown by `list`",
    },
    "job": {"choices": STREAM_JOBS},
    "statement": {"help": "a Spark SQL query"},
    "month": {"type": month, "help": "such as 2026-04"},
    "--format": {"choices": extracts.SUPPORTED_FORMATS, "default": "csv"},
    "--output": {"help": "folder in which to store the result under the query's name"},
    "--until": {
        "type": datetime.fromisoformat,
        "help": "the last arrival time to load",
    },
    "--strict": {
        "action": "store_true",
        "help": "publish nothing if any line is rejected",
    },
    "--every": {"help": "the trigger interval, such as '10 minutes'"},
    "--users-from": {"help": "folder with app_users.parquet, for cohort-retention"},
    "--vocabulary": {
        "type": vocabulary,
        "default": DEFAULT_VOCABULARY,
        "help": "event names as JSON",
    },
}
_COMMANDS: dict[str, tuple[Callable, str]] = {
    "dashboard": (_run_dashboard, "input_dir output_dir --vocabulary --strict"),
    "export": (_run_export, "data_dir output_dir --format --vocabulary"),
    "handoff": (_run_handoff, "data_dir output_dir --vocabulary"),
    "refresh-dashboard": (
        _refresh_dashboard,
        "data_dir store_dir output_dir --format --vocabulary",
    ),
    "measures": (_show_measures, "output_dir --format"),
    "load-users": (_load_users, "input_dir output_dir"),
    "load-events": (_load_events, "input_dir output_dir"),
    "query": (_run_query, "name data_dir --output --format"),
    "sql": (_run_sql, "data_dir statement --vocabulary"),
    "refresh-activity": (_refresh_activity, "data_dir store_dir --until --vocabulary"),
    "store-engagement": (_store_engagement, "data_dir store_dir --vocabulary"),
    "rebuild-month": (_rebuild_month, "data_dir store_dir month --vocabulary"),
    "merge-users": (_merge_users, "data_dir store_dir"),
    "store-copies": (_store_copies, "data_dir store_dir"),
    "erase": (_erase_deleted_users, "data_dir store_dir"),
    "stream": (
        _run_stream,
        "job inbox_dir store_dir --every --users-from --vocabulary",
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="staylens", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=30, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return 0
    if (
        args.command == "stream"
        and args.job == "cohort-retention"
        and args.users_from is None
    ):
        parser.error("cohort-retention needs --users-from")
    try:
        result = args.run(build_session(), args)
    except _INPUT_ERRORS as exc:
        print(f"staylens: {exc}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.rows, truncate=60)
    return 0
