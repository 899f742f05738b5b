"""Skew-resistant group aggregates and connected components."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.scratch import IterationCheckpointer

NUM_SALTS = 256

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-group aggregates to `df`, each given as (`F.min`, `F.max` or `F.sum`, column).

    A plain window would shuffle an entire group to one task. Instead, each group is salted by the
    `salt_by` column and only the partial aggregates are merged. Keys must not be null.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ]
    )
    window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_func(name).over(window) for name, (agg_func, _) in aggregates.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [*keys, "_salt"]).drop(
        "_salt"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    with_min = with_group_aggregates(
        bidirectional, ["node"], "other", least=(F.min, "other")
    )
    larger_neighbours = with_min.filter(F.col("other") > F.col("node"))
    return larger_neighbours.select(
        F.col("other").alias("high"), F.least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(edges, ["high"], "low", least=(F.min, "low"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_parent"), F.count("*").alias("n")
    )
    return nodes.filter(F.col("has_parent") & (F.col("n") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` must have columns `a` and `b`. Self-loops, duplicates and edges with a null endpoint are
    ignored. Alternating large-star and small-star operations (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014) never increase the edge count and converge in about log(n)
    iterations, even on long chains.
    """
    checkpointer = IterationCheckpointer()
    oriented = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    current_edges = checkpointer.advance(
        oriented.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.advance(_small_star(_large_star(current_edges)))
    return current_edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
