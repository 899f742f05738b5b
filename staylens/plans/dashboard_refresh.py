"""Incrementally refresh the published dashboard from new events and user updates.

The job persists all the state the reports need: a user-month summary and the users table. A refresh
merges only new data into them and recomputes the seven tables without rescanning historical events.
A late-arriving event or a user update can therefore restate any period.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import timestamp_ntz_literal
from staylens.operators import cohorts, kpis
from staylens.operators.shaping import union_by_name
from staylens.plans import dashboard
from staylens.plans.user_merge import UserTable
from staylens.sources import extracts, files, schemas
from staylens.sources.deliveries import filter_received_between
from staylens.sources.monthly_table import MonthlyTable
from staylens.sources.scratch import materialize, run_concurrently, temporary_tables
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_EVENT_COLUMNS = schemas.drop_columns(schemas.RECEIVED_EVENTS, "feature")
# The key columns and primary metric column of each table that has one value per key.
_KEY_METRIC_COLUMNS = {
    "daily_active_users": (["activity_date"], "dau"),
    "monthly_active_users": (["activity_month"], "mau"),
    "cohort_retention": (["cohort_month", cohorts.OFFSET_COLUMN], "retention_rate"),
    "churn_summary": (["activity_month"], "churn_rate"),
    "dropoff_funnel": (["segment", "stage_order"], "users"),
}


class IncrementalDashboard:
    """Maintains the seven dashboard tables in `output_dir`, with state tables in `store_dir`.

    Event and update merges are idempotent, and the checkpoint is written only after publishing,
    so a refresh interrupted at any point can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        output_dir: str,
        file_format: str = "csv",
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        extracts.validate_format(file_format)
        self._spark, self._output_dir = spark, output_dir
        self._file_format = file_format
        self._vocabulary = vocabulary
        self._marks = kpis.get_bitmask_columns(vocabulary)
        schema = {"user_id": "bigint", "activity_month": "date"} | dict.fromkeys(
            self._marks, "int"
        )
        ledger_dir = f"{store_dir}/dashboard_ledger"
        self._ledger = MonthlyTable(spark, ledger_dir, schema, "activity_month")
        self._users = UserTable(spark, f"{store_dir}/dashboard_accounts")
        self._intake = files.Journal(spark, f"{store_dir}/_dashboard_intake")

    def start_from(self, users: DataFrame) -> None:
        """Store the initial users snapshot, unless the job is already initialized."""
        self._users.start_from(users)

    @property
    def taken_in(self) -> dict:
        """The checkpoint of published data: events up to `received_through` and updates up to
        `last_update_id`, excluding updates that take effect at or after `changed_before`.
        """
        empty_checkpoint = dict.fromkeys(
            ("received_through", "last_update_id", "changed_before")
        )
        return self._intake.last() or empty_checkpoint

    @temporary_tables()
    def refresh(
        self, events: DataFrame, updates: DataFrame, before: datetime | None = None
    ) -> dashboard.Tables:
        """Ingest new rows from the event log and change feed, then publish and return the tables.

        If `before` is set, events received and updates effective at or after that time are
        deferred to a later refresh.
        """
        events = schemas.enforce_schema(events, _EVENT_COLUMNS, "events")
        updates = schemas.enforce_schema(updates, schemas.USER_UPDATES, "user updates")
        checkpoint = self.taken_in
        if before is not None:
            events = events.filter(F.col("received_at") < timestamp_ntz_literal(before))
            updates = updates.filter(
                F.col("changed_at") < timestamp_ntz_literal(before)
            )
        merge_tasks = [
            lambda: self._merge_events(events, checkpoint),
            lambda: self._merge_updates(updates, checkpoint),
        ]
        received_through, last_update_id = run_concurrently(self._spark, merge_tasks)
        users = materialize(
            self._users.read().select("user_id", "signup_date", "channel")
        )
        reports = kpis.CoreReports.from_ledger(
            users, self._ledger.read(), self._vocabulary
        )
        tables = dashboard.build_metric_tables(reports.materialized())
        published = dashboard.publish(
            self._spark, tables, self._output_dir, self._file_format
        )
        self._intake.append(
            {
                "received_through": received_through,
                "last_update_id": last_update_id,
                "changed_before": before,
            }
        )
        return published

    def _merge_events(self, events: DataFrame, checkpoint: dict) -> datetime | None:
        self._ledger.recover()
        # Include the high-water mark: more rows with that timestamp may have arrived since.
        new_events = filter_received_between(
            events, checkpoint["received_through"], None
        )
        batch = kpis.build_user_month_summary(
            new_events, self._vocabulary, newest=F.max("received_at")
        )
        max_received_by_month = dict(
            batch.groupBy("activity_month").agg(F.max("newest")).collect()
        )
        unioned = union_by_name(batch, self._ledger.read(max_received_by_month))
        bitmask_aggs = [F.bit_or(name).alias(name) for name in self._marks]
        self._ledger.replace(
            unioned.groupBy("user_id", "activity_month").agg(*bitmask_aggs),
            max_received_by_month,
        )
        return max(
            max_received_by_month.values(), default=checkpoint["received_through"]
        )

    def _merge_updates(self, updates: DataFrame, checkpoint: dict) -> int | None:
        last_id = F.lit(checkpoint["last_update_id"]).cast("bigint")
        was_deferred = F.col("changed_at") >= timestamp_ntz_literal(
            checkpoint["changed_before"]
        )
        pending_updates = updates.filter(
            last_id.isNull() | (F.col("update_id") > last_id) | was_deferred
        )
        count, max_update_id = pending_updates.agg(
            F.count("*"), F.greatest(F.max("update_id"), last_id)
        ).first()
        if count:
            self._users.merge(pending_updates)
        return max_update_id


def snapshot_key_metrics(tables: dashboard.Tables) -> DataFrame:
    """Materialize each table's primary metric as `table_name`, `row_key` and `value`."""

    def build_columns(name: str, keys: list[str], metric_col: str) -> list[Column]:
        row_key = F.concat_ws("|", *[F.col(key).cast("string") for key in keys])
        return [F.lit(name), row_key, F.col(metric_col).cast("double")]

    metric_dfs = [
        tables[name].select(build_columns(name, *spec))
        for name, spec in _KEY_METRIC_COLUMNS.items()
    ]
    return materialize(
        union_by_name(*[df.toDF("table_name", "row_key", "value") for df in metric_dfs])
    )


def compare_key_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two `snapshot_key_metrics` results, with null where one lacks the key."""
    old = before.withColumnRenamed("value", "value_before")
    new = after.withColumnRenamed("value", "value_after")
    return old.join(new, ["table_name", "row_key"], "full")
