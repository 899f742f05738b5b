"""Cluster bucketed candidates by similarity without enumerating every pair in a bucket.

The first pass compares each bucket member with a single pivot, which links a group of
near-duplicates in time linear in its size. The second pass compares only the unmatched members,
those outside their bucket's largest cluster, with the rest of the bucket. The resulting clusters
are identical to those from an all-pairs comparison within each bucket.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.grouping import connected_components, with_group_aggregates
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize

# Comparisons are split into tiles. Each side (probes, targets) has roughly this total `size`.
TILE_SIZE = 200_000
# Tile cost is probes * targets, so cap each side at roughly this many members, even small ones.
TILE_MEMBERS = 2_000

# Takes rows of `tile`, `is_probe`, `node`, `label` and `bucket` (null for pivot tiles).
# Returns the labels `a` and `b` of each similar probe-target pair within a tile.
Comparison = Callable[[DataFrame], DataFrame]


def _num_tiles(size: Column) -> Column:
    return F.ceil(size / TILE_SIZE)


def _tile_index(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_tiles)


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    pairs = non_pivots.groupBy("pivot", "node").agg(
        F.max("bucket_size").alias("bucket_size")
    )
    tile = F.xxhash64("pivot", _tile_index(_num_tiles(F.col("bucket_size"))))
    assignments = pairs.select(
        tile.alias("tile"),
        F.expr("stack(2, true, pivot, false, node) AS (is_probe, node)"),
    )
    null_bucket = F.lit(None).cast("bigint")
    return assignments.distinct().withColumns(
        {"label": F.col("node"), "bucket": null_bucket}
    )


def _build_unmatched_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = members.join(roots, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )
    cluster_sizes = labelled.groupBy("bucket", "label").agg(F.sum("size").alias("size"))
    largest = F.max(F.struct("size", "label"))
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        largest["label"].alias("largest"),
        (F.sum("size") - largest["size"]).alias("stray_size"),
    )
    rows = Lookup(bucket_stats.filter(F.col("stray_size") > 0)).join_to(
        labelled, ["bucket"], "inner"
    )
    grid_rows = _num_tiles(F.col("stray_size"))
    grid_columns = _num_tiles(F.col("bucket_size"))

    def assign_tile(is_probe: bool, tile_row: Column, tile_column: Column) -> Column:
        tile = F.xxhash64("bucket", tile_row, tile_column)
        return F.struct(tile.alias("tile"), F.lit(is_probe).alias("is_probe"))

    probes = F.transform(
        F.sequence(F.lit(0), grid_columns - 1),
        lambda i: assign_tile(True, _tile_index(grid_rows), i),
    )
    targets = F.transform(
        F.sequence(F.lit(0), grid_rows - 1),
        lambda i: assign_tile(False, i, _tile_index(grid_columns)),
    )
    assignments = F.when(F.col("label") == F.col("largest"), targets).otherwise(
        F.concat(probes, targets)
    )
    return rows.select(F.inline(assignments), "node", "label", "bucket")


def cluster_candidates(candidates: DataFrame, compare: Comparison) -> DataFrame:
    """Return `node` and `root` (the smallest node in its cluster) for every non-root node.

    `candidates` has one row per `node` and `bucket`, with the node's positive `size` and its
    `centrality`. Each bucket's pivot is the member with the highest centrality.
    """
    with_bucket_stats = with_group_aggregates(
        candidates.withColumn(
            "size", F.greatest("size", F.lit(TILE_SIZE // TILE_MEMBERS))
        ),
        ["bucket"],
        "node",
        bucket_size=(F.sum, "size"),
        best=(F.max, F.struct("centrality", "node")),
    )
    members = materialize(
        with_bucket_stats.filter(F.col("bucket_size") > F.col("size")).select(
            "bucket", "node", "size", "bucket_size", F.col("best.node").alias("pivot")
        )
    )
    pivot_roots = connected_components(compare(_build_pivot_tiles(members)))
    merged_roots = connected_components(
        compare(_build_unmatched_tiles(members, pivot_roots))
    )
    remapped = Lookup(merged_roots.toDF("root", "new_root")).join_to(
        pivot_roots, ["root"]
    )
    return remapped.select("node", F.coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )
