"""Test the physical plans and code paths that keep queries fast on large, skewed event logs."""

import re
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from staylens.operators import histories, journeys
from staylens.queries import activity, churn, estimates, funnels, retention
from staylens.queries.catalog import get_all_queries
from staylens.sources import lookup, scratch, tables
from tests.support import assert_matches_sql, rows, table

QUERIES = get_all_queries()
METRIC_MODULES = {
    module.__name__ for module in (activity, churn, estimates, funnels, retention)
}
METRIC_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ in METRIC_MODULES
]


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a physical plan, with automatic broadcast joins disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.maxMetadataStringLength": "999"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_event_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "app_events" in line
    ]


@pytest.mark.parametrize("name", METRIC_QUERY_NAMES)
def test_metrics_avoid_python_udfs_and_nested_loop_joins(
    spark, messy_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, messy_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize(
    ("name", "user_shuffles"),
    [
        ("stickiness", 1),
        ("monthly_churn", 1),
        ("power_user_curve", 1),
        ("rolling_active_users", 2),
        ("funnel_by_segment", 2),
        ("cohort_retention", 3),
        ("approx_rolling_active_users", 0),
    ],
)
def test_core_metrics_scan_once_and_aggregate_before_any_shuffle(
    spark, messy_dir, plan_of, name, user_shuffles
):
    plan = plan_of(QUERIES[name](spark, messy_dir))
    (scan,) = find_event_scans(plan)
    assert "In(event_type" in scan.partition("PushedFilters")[2]
    assert not re.search("feature:|received_at:", scan.partition("ReadSchema")[2])
    pre_shuffle_plan = plan.partition(scan)[0].rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan
    assert (
        len(re.findall(r"Exchange hashpartitioning\([^)]*user_id", plan))
        == user_shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "active_users_by_plan_held",
        "configured_funnels",
        "erase_deleted_users",
        "first_session_paths",
        "ordered_funnel",
        "read_events",
        "step_transitions",
        "stream_event_ingest",
        "user_sessions",
    ],
)
def test_large_input_code_paths_match_reference_sql(
    spark, messy_dir, monkeypatch, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(histories, "FLOOD_ROWS", 30)
    assert_matches_sql(QUERIES[name](spark, messy_dir), name, messy_dir)


def count_raw_event_shuffles(plan: str) -> int:
    """Count event scans that feed a shuffle with no aggregation or Bloom filter in between."""
    node_path, count = [], 0
    for line in plan.splitlines():
        depth = re.search("[A-Z]|$", line).start()
        node_path = [
            *[(level, text) for level, text in node_path if level < depth],
            (depth, line),
        ]
        if "FileScan" in line and re.search("app_events|stored_events", line):
            path_text = "".join(text for _, text in node_path)
            _, shuffle, pre_shuffle_plan = path_text.rpartition(
                "Exchange hashpartitioning"
            )
            count += bool(shuffle) and not re.search(
                "Aggregate|_bits", pre_shuffle_plan
            )
    return count


@pytest.mark.parametrize(
    ("name", "allowed"),
    [
        ("ordered_funnel", 0),
        ("active_users_by_plan_held", 0),
        ("erase_deleted_users", 1),
    ],
)
def test_large_lookups_do_not_shuffle_raw_events(
    spark, messy_dir, plan_of, monkeypatch, name, allowed
):
    """Erasure is allowed one shuffle because it repartitions the events by month to copy them."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    write_parquet = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write_parquet
    ) as spy:
        result_df = QUERIES[name](spark, messy_dir)
    output_dfs = [result_df, *[call.args[0]._df for call in spy.call_args_list]]
    assert sum(count_raw_event_shuffles(plan_of(df)) for df in output_dfs) == allowed


def test_feature_transitions_shuffle_raw_events_once(spark, messy_dir, plan_of):
    plan = plan_of(journeys.count_feature_transitions(tables.events(spark, messy_dir)))
    assert count_raw_event_shuffles(plan) == 1


def test_temporary_tables_and_stale_checkpoints_are_cleaned_up(
    spark, tmp_path, settings
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    checkpointer = scratch.IterationCheckpointer()
    df = spark.range(1)
    for _ in range(3):
        with scratch.temporary_tables():
            (materialized_df,) = scratch.run_concurrently(
                spark, [partial(scratch.materialize, df)]
            )
            df = checkpointer.advance(materialized_df.selectExpr("id + 1 AS id"))
    assert rows(df) == [(3,)] and len(list(tmp_path.iterdir())) == 1


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)

    def is_broadcast(label: str) -> bool:
        label_lookup = lookup.Lookup(
            table(spark, {"id": "bigint", "label": "string"}, [(1, label)])
        )
        return "BroadcastExchange" in plan_of(
            label_lookup.join_to(spark.range(5), ["id"])
        )

    assert is_broadcast("short") and not is_broadcast("x" * 1000)


def test_large_lookup_spreads_skewed_join_key_across_partitions(
    spark, monkeypatch, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    skewed_df = spark.range(6400, numPartitions=64).select(
        (F.col("id") * 0).alias("id")
    )
    joined_df = lookup.Lookup(spark.range(3)).join_to(skewed_df, ["id"], "inner")
    partition_sizes = [
        size
        for (size,) in rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) <= 6400 / 3


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path, settings):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    assert rows(scratch.materialize(spark.range(2))) == [(0,), (1,)]
    assert list(tmp_path.rglob("*.parquet"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(mock_spark, "table")
