"""Helpers for joining and reshaping aggregated DataFrames."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylens.functions.dates import months_apart
from staylens.sources.scratch import materialize


def calendar_window(period_col: str) -> WindowSpec:
    """Return an ordered, unpartitioned window. One row per day or month fits in a single task."""
    return Window.orderBy(period_col)


def fill_calendar_gaps(df: DataFrame, period_col: str, unit: str = "day") -> DataFrame:
    """Add a null-filled row for each missing day or month between the first and last period."""
    period_diff, add_periods = {
        "day": (F.datediff, F.date_add),
        "month": (months_apart, F.add_months),
    }[unit]
    next_period = F.lead(period_col).over(calendar_window(period_col))
    spans = df.withColumn(
        "_missing", F.coalesce(period_diff(next_period, period_col) - 1, F.lit(0))
    )
    return spans.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), "_missing"))
    ).select(
        add_periods(period_col, "_step").alias(period_col),
        *[
            F.when(F.col("_step") == 0, F.col(name)).alias(name)
            for name in df.columns
            if name != period_col
        ],
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based row index ordered by `order_by`, avoiding a single-partition sort.

    Rows are range-partitioned and sorted. Only per-partition aggregates are shuffled to a single
    task, to compute each partition's offset.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_id").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_range")) - F.col("rows")
    offsets = partition_stats.select(
        "_range", (preceding_rows - F.col("first")).alias("_shift")
    )
    row_index = F.col("_id") + F.col("_shift")
    return sorted_df.join(offsets, "_range").select(
        *df.columns, row_index.alias(index_col)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join using null-safe equality, keeping the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def build_report_grid(
    row_labels: DataFrame, column_labels: DataFrame, num_buckets: int = 64
) -> DataFrame:
    """Build a dense report grid as the Cartesian product of distinct row and column labels.

    Column labels are hashed into buckets and equi-joined to row labels replicated per bucket, so
    neither side has to fit in a broadcast or a single task.
    """
    replicated_rows = row_labels.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    bucket = F.pmod(F.hash(*column_labels.columns), F.lit(num_buckets))
    return replicated_rows.join(
        column_labels.withColumn("_tile", bucket), "_tile"
    ).drop("_tile")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into exactly one row."""
    unioned = union_by_name(*dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def with_subtotals(
    df: DataFrame, dimensions: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Sum the measure columns over every subset of `dimensions`, labeled in `grouped_by`.

    Expanding the finest-grain aggregates instead of raw rows keeps a cube as cheap as one groupBy.
    """
    measures = [name for name in df.columns if name not in (*within, *dimensions)]
    grouping_sets = [
        [
            *within,
            *[name for index, name in enumerate(dimensions) if bitmask >> index & 1],
        ]
        for bitmask in range(2 ** len(dimensions))
    ]
    grouping_label = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    subtotals = df.groupingSets(grouping_sets, *within, *dimensions).agg(
        F.when(grouping_label == "", "all")
        .otherwise(grouping_label)
        .alias("grouped_by"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return subtotals.select(*within, "grouped_by", *dimensions, *measures)
