"""Tests that each task sorts a bounded number of rows, even with few shuffle partitions."""

from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators import histories, journeys, sessions
from tests.support import rows

TASK_ROWS = 250


@pytest.fixture
def events(spark, monkeypatch, settings) -> DataFrame:
    """Return skewed events ten minutes apart: 4,000 for one hot key, four each for 1,000 users."""
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(histories, "FLOOD_ROWS", 100)
    monkeypatch.setattr(histories, "TASK_ROWS", TASK_ROWS, raising=False)
    return spark.range(8000).selectExpr(
        "if(id < 4000, 0, id div 4) AS user_id",
        "TIMESTAMP_NTZ '2024-06-01 00:00:00' + id * INTERVAL 10 MINUTES AS event_time",
        "'feature_used' AS event_type",
        "'board' AS feature",
    )


def fullest_task(table: DataFrame, weight=1) -> int:
    partition_sizes_df = table.groupBy(F.spark_partition_id()).agg(
        F.sum(F.lit(weight)).alias("size")
    )
    return max(size for (size,) in rows(partition_sizes_df, "size"))


def test_feature_transitions_use_bounded_partitions(events):
    with mock.patch.object(
        journeys, "with_next_step", wraps=journeys.with_next_step
    ) as spy:
        assert rows(journeys.count_feature_transitions(events)) == [
            ("board", None, 1001, 0),
            ("board", "board", 6999, 0),
        ]
    assert max(map(fullest_task, spy.call_args.args[0])) < 2 * TASK_ROWS


def test_step_transitions_use_bounded_partitions(events):
    with mock.patch.object(
        journeys, "with_next_step", wraps=journeys.with_next_step
    ) as spy:
        assert rows(
            journeys.step_transitions(events), "to_step", "transitions", "users"
        ) == [
            ("end", 1001, 1001),
            ("feature_used", 6999, 1001),
        ]
    assert max(map(fullest_task, spy.call_args.args[0])) < 2 * TASK_ROWS


def test_sessionization_uses_bounded_partitions(events):
    with mock.patch.object(sessions, "materialize", wraps=sessions.materialize) as spy:
        sessions_df = sessions.user_sessions(events)
    assert rows(sessions_df, "event_count") == [(4,)] * 1000 + [(4000,)]
    assert (
        fullest_task(sessions_df.filter("user_id != 0"), F.col("event_count"))
        < 2 * TASK_ROWS
    )
    assert fullest_task(spy.call_args.args[0], F.col("events")) < 2 * TASK_ROWS
