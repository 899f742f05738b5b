"""Table maintenance and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import accounts, quality
from staylens.plans.activity_refresh import ActivityTable
from staylens.plans.engagement_store import (
    EngagementStore,
    get_previous_month,
    get_latest_arrival_month,
)
from staylens.plans.erasure import ErasableStore
from staylens.plans.user_merge import UserTable
from staylens.sources import tables
from staylens.sources.deliveries import compute_range_bounds, split_by_arrival
from staylens.sources.extracts import write_extract
from staylens.sources.scratch import create_scratch_folder

# Number of sequential batches used to load historical data.
NUM_BATCHES = 3


def incremental_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-month activity table incrementally, in arrival order, and return it."""
    events = tables.read_received_events(spark, data_dir)
    table = ActivityTable(spark, create_scratch_folder(spark, "activity"))
    for upper_bound in compute_range_bounds(events, "received_at", NUM_BATCHES):
        table.refresh(events, upper_bound)
    return table.read()


def backfill_engagement_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load engagement as of the last month-end, backfill that month and return daily totals."""
    events = tables.read_received_events(spark, data_dir)
    store = EngagementStore(spark, create_scratch_folder(spark, "engagement"))
    if (cutoff := get_latest_arrival_month(events)) is not None:
        store.load(events, received_before=cutoff)
        store.rebuild_month(events, get_previous_month(cutoff))
    return store.daily_totals()


def merge_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the users table in batches and return the result."""
    table = UserTable(spark, create_scratch_folder(spark, "accounts"))
    table.start_from(tables.users(spark, data_dir))
    for batch in split_by_arrival(
        tables.user_updates(spark, data_dir), "update_id", NUM_BATCHES
    ):
        table.merge(batch)
    return table.read()


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's plan history as validity intervals."""
    users = tables.users(spark, data_dir)
    updates = tables.user_updates(spark, data_dir)
    history = accounts.plan_history(users, updates)
    return write_extract(history, create_scratch_folder(spark, "plans"), "plan_history")


def active_users_by_plan_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAU by the plan in effect at the time of each user's activity."""
    users, events = tables.read_users_and_events(spark, data_dir)
    return accounts.active_users_by_plan_held(
        users, events, tables.user_updates(spark, data_dir)
    )


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted accounts from stored copies of users and events, reporting removals by month."""
    store = ErasableStore(spark, create_scratch_folder(spark, "erasure"))
    store.load(
        tables.users(spark, data_dir), tables.read_received_events(spark, data_dir)
    )
    return store.erase(tables.user_updates(spark, data_dir))


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that fail each of ten data quality checks."""
    return quality.input_quality_audit(*tables.read_users_and_events(spark, data_dir))


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in each day's DAU from events that arrived after the day ended."""
    return quality.late_arrival_restatement(
        tables.read_received_events(spark, data_dir)
    )
