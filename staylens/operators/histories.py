"""Skew-aware ordering of per-user event histories.

Ordinary users are shuffled once and sorted per user. Heavy users (skewed keys) are detected first,
deduplicated before repartitioning, and sorted in hourly buckets. Both subsets are repartitioned
based on their row counts, so a larger log produces more tasks rather than larger ones.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import epoch_hour
from staylens.functions.rates import zero_if_null
from staylens.sources.lookup import Lookup

# Skew threshold: a user with more rows than this is treated as a heavy user.
FLOOD_ROWS = 20_000
# Target number of rows per sort task.
TASK_ROWS = 500_000


class SkewSplitHistories(NamedTuple):
    """Deduplicated rows, partitioned by user (ordinary users) or user and `hour` (heavy users)."""

    ordinary: DataFrame
    flooding: DataFrame


def find_heavy_users(rows: DataFrame) -> Lookup:
    """Return the users with more than `FLOOD_ROWS` rows, along with their `row_count`.

    All other users' rows are counted under a null `user_id`, which never matches as a join key.
    """
    user_counts = rows.groupBy("user_id").count()
    heavy_user_id = F.when(F.col("count") > FLOOD_ROWS, F.col("user_id")).alias(
        "user_id"
    )
    return Lookup(
        user_counts.groupBy(heavy_user_id).agg(F.sum("count").alias("row_count"))
    )


def _repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    # By default, Spark sizes partitions by compressed bytes and never increases their number.
    min_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(min_partitions, math.ceil(row_count / TASK_ROWS)), *keys
    )


def deduplicate_and_split_by_skew(rows: DataFrame) -> SkewSplitHistories:
    """Deduplicate `rows` and split them into ordinary-user and heavy-user subsets."""
    heavy_users = find_heavy_users(rows)
    is_ordinary = F.col("user_id").isNull()
    ordinary_row_count, skewed_row_count = heavy_users.rows.agg(
        *[
            zero_if_null(F.sum(F.when(condition, F.col("row_count"))))
            for condition in (is_ordinary, ~is_ordinary)
        ]
    ).first()
    ordinary = heavy_users.join_to(rows, ["user_id"], "left_anti")
    skewed = heavy_users.join_to(rows, ["user_id"], "left_semi").distinct()
    skewed_with_hour = skewed.withColumn("hour", epoch_hour("event_time"))
    return SkewSplitHistories(
        _repartition_by_row_count(ordinary, ordinary_row_count, "user_id").distinct(),
        _repartition_by_row_count(
            skewed_with_hour, skewed_row_count, "user_id", "hour"
        ),
    )


def with_adjacent_value(
    history: DataFrame,
    time_bucket: Column,
    order_cols: Sequence[str],
    value: str,
    name: str,
    backwards: bool = False,
) -> DataFrame:
    """Add column `name` with the `value` from the user's next row (previous, if `backwards`).

    `value` must be non-null. Rows are sorted within each `time_bucket`, so no task sorts a user's
    full history. Only the last row of each bucket goes through a second window, which looks up
    the first value of the next bucket.
    """
    direction = F.desc if backwards else F.asc
    bucket_window = Window.partitionBy("user_id", "_slice").orderBy(
        *map(direction, order_cols)
    )
    user_window = Window.partitionBy("user_id").orderBy(direction("_slice"))
    with_lead = history.withColumn("_slice", time_bucket).withColumns(
        {
            name: F.lead(value).over(bucket_window),
            "_opening": F.first(value).over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    boundary_rows = with_lead.filter(F.col(name).isNull()).withColumn(
        name, F.lead("_opening").over(user_window)
    )
    return (
        with_lead.filter(F.col(name).isNotNull())
        .unionByName(boundary_rows)
        .drop("_slice", "_opening")
    )


def with_next_step(
    histories: SkewSplitHistories, step: str, name: str
) -> SkewSplitHistories:
    """Add column `name` with the user's next `step`, ordered by event time and then by step."""
    order_cols = ["event_time", step]
    next_step = F.lead(step).over(Window.partitionBy("user_id").orderBy(*order_cols))
    return SkewSplitHistories(
        histories.ordinary.withColumn(name, next_step),
        with_adjacent_value(
            histories.flooding, F.col("hour"), order_cols, step, name
        ).drop("hour"),
    )
