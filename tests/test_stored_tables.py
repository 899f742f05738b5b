"""Tests for stored tables and their batch jobs: idempotency, recovery and incremental writes."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from staylens.plans.activity_refresh import ActivityTable
from staylens.plans.engagement_store import EngagementStore
from staylens.plans.erasure import ErasableStore
from staylens.plans.user_merge import UserTable
from staylens.sources import files, monthly_table, schemas, tables
from staylens.sources.batch_table import BatchTable, UpsertTable
from staylens.sources.deliveries import split_by_arrival, filter_received_between
from staylens.sources.monthly_table import DeduplicatedTable, MonthlyTable
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    parse_date,
    make_events_df,
    rows,
    stopping_at,
    table,
    make_users_df,
)

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "string"}
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
EXPECTED_ERASURE_REPORT = [
    (None, 0, 1, 1),
    (parse_date("2024-01-01"), 1, 0, 0),
    (parse_date("2024-02-01"), 3, 1, 1),
    (parse_date("2024-03-01"), 0, 1, 1),
]


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_journal_recovers_length_and_rejects_overwrite(spark, tmp_path):
    for index in range(11):
        journal = files.Journal(spark, str(tmp_path))
        assert len(journal) == index
        journal.append({"number": index})
    with pytest.raises(FileExistsError):
        journal.write(10, {})
    assert journal.last() == {"number": 10}


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with stopping_at(files.Journal, "write"):
        batch_table.write(0, table(spark, KEY_VALUE_SCHEMA, [(1, "interrupted")]))
    assert rows(batch_table.read()) == []
    batch_table.write(0, table(spark, KEY_VALUE_SCHEMA, [(1, "finished")]), step=4)
    batch_table.write(0, table(spark, KEY_VALUE_SCHEMA, [(1, "replayed")]), step=5)
    assert (rows(batch_table.read()), batch_table.progress) == (
        [(1, "finished")],
        {"step": 4},
    )
    with pytest.raises(ValueError, match="expects batch 1"):
        batch_table.write(2, table(spark, KEY_VALUE_SCHEMA, []))


def test_compaction_keeps_latest_records_and_bounds_directory_count(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    upsert_table.max_live = 2
    for batch_id, keys in enumerate(
        [(1, 2, None), (2,), (3, None), (), (2,), (4,), (2,), (5,), (3,)]
    ):
        updates = {key: f"batch {batch_id}" for key in keys}
        upsert_table.write(
            batch_id, table(spark, KEY_VALUE_SCHEMA, list(updates.items()))
        )
        expected.update(updates)
        assert sorted(rows(upsert_table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(list(tmp_path.glob("slot-*"))) == 7


def test_stale_version_does_not_replace_latest_after_compaction(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], newest_by=["value"]
    )
    upsert_table.max_live = 2
    for batch_id, version in enumerate(["v9", None, "v2", "v1"]):
        upsert_table.write(batch_id, table(spark, KEY_VALUE_SCHEMA, [(1, version)]))
    assert rows(upsert_table.read()) == [(1, "v9")]


def test_deduplicated_table_inserts_each_key_once(spark, tmp_path):
    schema = {"month": "date", **KEY_VALUE_SCHEMA}
    june = parse_date("2024-06-01")
    july = parse_date("2024-07-01")
    dedup_table = DeduplicatedTable(
        spark, str(tmp_path), schema, "month", ["month", "key"]
    )
    dedup_table.add(
        0, table(spark, schema, [(june, 1, "c"), (june, 1, "b"), (june, None, "b")])
    )
    batch_df = table(
        spark, schema, [*[(june, key, "a") for key in (1, None, 2)], (july, 1, "a")]
    )
    for _ in range(2):
        assert rows(dedup_table.add(1, batch_df)) == [
            (june, 2, "a", 1),
            (july, 1, "a", 1),
        ]
    assert rows(dedup_table.read([june]), "key", "value") == [
        (None, "b"),
        (1, "b"),
        (2, "a"),
    ]


def test_batch_shuffle_size_does_not_grow_with_partition_size(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    june = parse_date("2024-06-01")

    def make_keys_df(start: int, end: int):
        return spark.range(start, end).select(
            F.lit(june).alias("month"), F.col("id").alias("key")
        )

    dedup_table = DeduplicatedTable(
        spark,
        str(tmp_path),
        {"month": "date", "key": "bigint"},
        "month",
        ["month", "key"],
    )
    for batch_id, history_size in enumerate([1_000, 200_000]):
        dedup_table.add(batch_id, make_keys_df(0, history_size))
        assert (
            500
            <= dedup_table.possible_copies(
                make_keys_df(-500, 500), [june], [june], 1000
            ).count()
            < 550
        )


def test_deduplication_key_filter_excludes_rows_from_new_months(spark, tmp_path):
    schema = {"month": "date", "day": "date", "key": "bigint"}
    june = parse_date("2024-06-01")
    july = parse_date("2024-07-01")
    dedup_table = DeduplicatedTable(
        spark, str(tmp_path), schema, "month", [*schema], "day"
    )
    initial_rows = [(None, june, 1), (june, june, None), (june, june, 1)]
    dedup_table.add(0, table(spark, schema, initial_rows))
    with mock.patch.object(
        monthly_table, "KeyFilter", wraps=monthly_table.KeyFilter
    ) as spy:
        inserted_df = dedup_table.add(
            1, table(spark, schema, [*initial_rows, (july, july, 1), (july, july, 1)])
        )
    assert rows(inserted_df) == [(july, july, 1, 1)]
    assert rows(spy.call_args.args[0]) == initial_rows


def test_writes_one_file_per_month_regardless_of_input_partitions(spark, tmp_path):
    ids_df = spark.range(4800, numPartitions=16)
    monthly_df = ids_df.withColumn(
        "month", F.add_months(F.lit(parse_date("2024-01-01")), F.col("id") % 12)
    )
    MonthlyTable(
        spark, str(tmp_path), {"id": "bigint", "month": "date"}, "month"
    ).write(monthly_df)
    assert len(get_parquet_mtimes(tmp_path)) == 12


def test_rebuild_month_prunes_event_date_partitions(spark, tmp_path):
    events_df = make_events_df(
        spark, (1, "2024-01-31 23:59"), (2, "2024-02-01"), (3, "2024-02-29 23:59")
    )
    dated_df = events_df.withColumn("event_date", F.to_date("event_time"))
    log_dir = tmp_path / "log"
    dated_df.write.partitionBy("event_date").parquet(str(log_dir))
    # Add a corrupt file so the read fails unless the January partition is pruned.
    (log_dir / "event_date=2024-01-31" / "broken.parquet").write_text("not Parquet")
    store = EngagementStore(spark, str(tmp_path))
    store.rebuild_month(
        spark.read.schema(dated_df.schema).parquet(str(log_dir)),
        parse_date("2024-02-01"),
    )
    assert rows(store.table.read(), "user_id") == [(2,), (3,)]


def test_activity_refresh_resumes_and_includes_late_rows_and_watermark_ties(
    spark, tmp_path
):
    initial_events = [(1, "2024-01-05"), (2, "2024-02-07"), (1, "2024-03-01")]
    event_at_watermark = (3, "2024-03-01")
    late_event = (1, "2024-01-31 08:00", "feature_used", "board", "2024-03-20")
    activity_table = ActivityTable(spark, str(tmp_path))
    activity_table.refresh(make_events_df(spark, *initial_events))
    february_mtimes = get_parquet_mtimes(
        tmp_path / "user_months" / "activity_month=2024-02-01"
    )

    all_events_df = make_events_df(
        spark, *initial_events, event_at_watermark, late_event, late_event
    )
    with stopping_at(MonthlyTable, "_overwrite"):
        activity_table.refresh(all_events_df)
    assert activity_table.loaded_through == parse_timestamp("2024-03-01")
    for _ in range(2):
        activity_table.refresh(all_events_df)
        assert rows(
            activity_table.read(), "user_id", "activity_month", "active_days"
        ) == [
            (1, parse_date("2024-01-01"), 2),
            (1, parse_date("2024-03-01"), 1),
            (2, parse_date("2024-02-01"), 1),
            (3, parse_date("2024-03-01"), 1),
        ]
    assert activity_table.loaded_through == parse_timestamp("2024-03-20")
    assert (
        february_mtimes
        and february_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )


def test_filter_received_between_prunes_old_partitions(spark, tmp_path):
    events_df = make_events_df(
        spark, (1, "2024-01-05"), (2, "2024-02-07 08:00"), (3, "2024-02-07 10:00")
    )
    dated_df = events_df.withColumn("received_date", F.to_date("received_at"))
    dated_df.write.partitionBy("received_date").parquet(str(tmp_path), "append")
    # Add a corrupt file so the read fails unless the old partition is pruned.
    (tmp_path / "received_date=2024-01-05" / "broken.parquet").write_text("not Parquet")
    stored_df = spark.read.schema(dated_df.schema).parquet(str(tmp_path))
    assert rows(
        filter_received_between(stored_df, parse_timestamp("2024-02-07 09:00"), None),
        "user_id",
    ) == [(3,)]


def test_rebuild_month_does_not_rewrite_other_partitions(spark, tmp_path):
    def make_late_event(user_id, event_time, received_at):
        return (user_id, event_time, "feature_used", None, received_at)

    events_df = make_events_df(
        spark,
        (1, "2024-01-05"),
        (None, "2024-02-29 23:59:59.999999"),
        make_late_event(2, "2024-01-05", "2024-03-02"),
        make_late_event(2, "2024-02-01", "2024-03-01"),
        (2, "2024-03-01"),
    )
    store = EngagementStore(spark, str(tmp_path))
    store.load(events_df, received_before=parse_date("2024-03-01"))
    january_mtimes = get_parquet_mtimes(
        tmp_path / "engagement" / "activity_month=2024-01-01"
    )
    for _ in range(2):
        store.rebuild_month(events_df, parse_date("2024-02-01"))
        assert rows(
            store.daily_totals(), "activity_date", "engagement_events", "dau"
        ) == [
            (parse_date("2024-01-05"), 1, 1),
            (parse_date("2024-02-01"), 1, 1),
            (parse_date("2024-02-29"), 1, 0),
        ]
    assert (
        january_mtimes
        and january_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )


def test_user_merge_is_order_independent_and_idempotent(spark, messy_dir, tmp_path):
    user_table = UserTable(spark, str(tmp_path))
    batches = split_by_arrival(tables.user_updates(spark, messy_dir), "update_id", 3)
    with pytest.raises(FileNotFoundError):
        user_table.merge(batches[0])
    for batch_df in [*reversed(batches), batches[1]]:
        user_table.start_from(tables.users(spark, messy_dir))
        user_table.merge(batch_df)
    assert_matches_sql(user_table.read(), "merge_user_updates", messy_dir)


@pytest.fixture
def store(spark, tmp_path) -> ErasableStore:
    retained_events = [
        (1, "2024-01-05"),
        (1, "2024-02-05"),
        (1, "2024-02-05"),
        (None, "2024-02-06"),
    ]
    events_df = make_events_df(
        spark, *retained_events, (2, "2024-02-07"), (2, "2024-03-07"), (2, None)
    )
    erasable_store = ErasableStore(spark, str(tmp_path))
    erasable_store.load(make_users_df(spark, (1, "2024-01-01"), (2, None)), events_df)
    return erasable_store


@pytest.fixture
def deletions(spark):
    updates = [
        (1, 1, "2024-02-02", False),
        (2, 1, "2024-02-01", True),
        (3, 2, "2024-02-01", True),
    ]
    records = [
        (update_id, user_id, parse_timestamp(ts), is_deleted)
        for update_id, user_id, ts, is_deleted in updates
    ]
    return table(spark, schemas.USER_UPDATES, records)


def test_erasure_purges_deleted_users_and_rerun_rewrites_no_files(
    spark, store, deletions, tmp_path
):
    january_mtimes = get_parquet_mtimes(
        tmp_path / "stored_events" / "event_month=2024-01-01"
    )
    assert rows(store.erase(deletions)) == EXPECTED_ERASURE_REPORT
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert january_mtimes and january_mtimes.items() <= mtimes_after.items()
    user_ids_df = (
        spark.read.schema("user_id bigint").parquet(*map(str, mtimes_after)).distinct()
    )
    assert rows(user_ids_df) == [(None,), (1,)]
    store.erase(deletions)
    assert get_parquet_mtimes(tmp_path) == mtimes_after


def test_erasure_recovers_retained_rows_after_interrupted_overwrite(
    spark, store, deletions
):
    with stopping_at(MonthlyTable, "_publish"):
        store.erase(deletions)
    # Worst-case failure: the partition's old files are deleted but the new ones are not published.
    empty_df = schemas.create_empty_df(spark, schemas.RECEIVED_EVENTS)
    empty_df.write.parquet(f"{store.events.path}/event_month=2024-02-01", "overwrite")
    assert rows(store.erase(deletions)) == EXPECTED_ERASURE_REPORT
    assert rows(store.events.read(), "user_id") == [(None,), (1,), (1,), (1,)]
    assert rows(store.users.read(), "user_id") == [(1,)]


@pytest.mark.parametrize("step", ["_overwrite", "_publish", "_finish"])
def test_interrupted_erasure_leaves_no_orphaned_user_data(
    spark, store, deletions, tmp_path, step
):
    with stopping_at(MonthlyTable, step):
        store.erase(deletions)
    assert rows(store.erase(deletions)) == EXPECTED_ERASURE_REPORT
    report_df = store.erase(
        table(
            spark, schemas.USER_UPDATES, [(4, 1, parse_timestamp("2024-04-01"), True)]
        )
    )
    assert (
        sum(rows_kept + rows_erased for _, rows_kept, rows_erased, _ in rows(report_df))
        == 7
    )
    user_ids_df = spark.read.schema("user_id bigint").parquet(
        *map(str, get_parquet_mtimes(tmp_path))
    )
    assert rows(user_ids_df) == [(None,)]


@pytest.fixture
def write_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write, including operators added by the writer."""
    plans = []
    original_parquet = DataFrameWriter.parquet
    skip_execution = (
        spark._jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
    )

    def capture_plan_and_write(writer, path, *args, **options):
        command = writer.format("parquet")._jwrite.saveCommand(
            spark._jvm.scala.Some(path)
        )
        execution = spark._jsparkSession.sessionState().executePlan(
            command, skip_execution
        )
        plans.append(execution.executedPlan().toString())
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_load_and_erase_do_not_sort_by_partition_column(
    spark, messy_dir, tmp_path, settings, write_plans
):
    settings({MAX_WRITERS_CONF: "0"})
    erasable_store = ErasableStore(spark, str(tmp_path))
    erasable_store.load(
        tables.users(spark, messy_dir), tables.read_received_events(spark, messy_dir)
    )
    report_df = erasable_store.erase(tables.user_updates(spark, messy_dir))
    assert_matches_sql(report_df, "erase_deleted_users", messy_dir)
    for partition_col in ("cohort_month", "event_month"):
        assert any(
            "WriteFiles" in plan and partition_col in plan for plan in write_plans
        )
        assert not any(f"Sort [{partition_col}" in plan for plan in write_plans)


def test_erasure_preserves_duplicates_and_nulls_when_partitions_exceed_writer_limit(
    spark, deletions, tmp_path
):
    event_times = [None, *[f"{year}-06-15" for year in range(1950, 1990)]]
    events_df = make_events_df(
        spark, *[(user_id, ts) for user_id in (1, 2, None, 1) for ts in event_times]
    )
    erasable_store = ErasableStore(spark, str(tmp_path))
    erasable_store.load(make_users_df(spark), events_df)
    assert rows(erasable_store.erase(deletions), "rows_kept", "rows_erased") == [
        (3, 1)
    ] * len(event_times)
    expected_df = events_df.filter("user_id IS DISTINCT FROM 2")
    assert rows(erasable_store.events.read(), *events_df.columns) == rows(expected_df)


def test_erasure_restores_session_config(spark, store, deletions, settings):
    settings({MAX_WRITERS_CONF: "2"})
    with stopping_at(MonthlyTable, "_publish"):
        store.erase(deletions)
    assert spark.conf.get(MAX_WRITERS_CONF) == "2"
    spark.conf.unset(MAX_WRITERS_CONF)
    assert rows(store.erase(deletions)) == EXPECTED_ERASURE_REPORT
    assert spark.conf.get(MAX_WRITERS_CONF, None) is None
