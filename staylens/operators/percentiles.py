"""Exact percentiles computed without collecting or sorting an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.shaping import null_safe_join
from staylens.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_width: int = 4096,
) -> DataFrame:
    """Return each group's `size` and exact nearest-rank percentiles of the integer `value_col`.

    A histogram locates the bucket containing each percentile, and only those buckets are ranked.
    Each window partition holds one row per bucket of a group, or at most `bucket_width` rows of a
    single bucket.
    """
    bucket = F.floor(F.col(value_col) / bucket_width).alias("_band")
    value_counts = materialize(
        df.groupBy(*group_cols, bucket, value_col).agg(F.count("*").alias("_rows"))
    )

    group_window = Window.partitionBy(*group_cols)
    histogram = value_counts.groupBy(*group_cols, "_band").agg(
        F.sum("_rows").alias("_in_band")
    )
    histogram = histogram.withColumns(
        {
            "_below": F.sum("_in_band").over(group_window.orderBy("_band"))
            - F.col("_in_band"),
            "size": F.sum("_in_band").over(group_window),
        }
    )

    def reaches_percentile(count: Column, percentile: int) -> Column:
        return count * 100 >= F.col("size") * percentile

    count_below = F.col("_below")
    cumulative_count = F.col("_below") + F.col("_in_band")
    contains_percentile = [
        reaches_percentile(cumulative_count, p) & ~reaches_percentile(count_below, p)
        for p in percentiles.values()
    ]
    target_buckets = histogram.filter(
        F.array_contains(F.array(*contains_percentile), True)
    )

    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    ranked = null_safe_join(value_counts, target_buckets, [*group_cols, "_band"])
    ranked = ranked.withColumn(
        "_rank", count_below + F.sum("_rows").over(bucket_window)
    )
    return ranked.groupBy(*group_cols).agg(
        F.max("size").alias("size"),
        *[
            F.min(
                F.when(reaches_percentile(F.col("_rank"), percentile), F.col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ],
    )
