"""Tests for connected components and candidate clustering, including heavily skewed groups."""

import random

from pyspark.sql import functions as F

from staylens.llm.grouping import connected_components, with_group_aggregates
from staylens.llm.linking import cluster_candidates
from tests.llm.corpus import find_connected_components


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(700, leaf) for leaf in range(500, 900)]]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (5, None), (None, None)], "a long, b long"
    )
    expected = {
        node: root
        for node, root in find_connected_components(range(1300), edges).items()
        if node != root
    }
    assert sorted(connected_components(edges_df).collect()) == list(expected.items())


def test_skewed_group_is_spread_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(9000).withColumn("key", F.col("id") * 0)
    result = with_group_aggregates(
        skewed_df, ["key"], "id", size=(F.sum, F.lit(1)), top=(F.max, "id")
    )
    partition_counts = (
        result.groupBy(F.spark_partition_id(), "size", "top").count().collect()
    )
    assert {(row.size, row.top) for row in partition_counts} == {(9000, 8999)}
    assert max(row["count"] for row in partition_counts) < 9000 / 4


def test_clustering_uses_linear_comparisons_and_links_similar_outliers(spark):
    """Nodes below 2,000 form one cluster, and the outliers 2,000 and 2,001 form another."""
    comparison_counts = []

    def find_similar_pairs(tiles):
        probes = tiles.filter("is_probe").selectExpr("tile", "label AS a")
        pairs = probes.join(
            tiles.filter("NOT is_probe").selectExpr("tile", "label AS b"), "tile"
        )
        comparison_counts.append(pairs.count())
        return pairs.filter("(a < 2000) = (b < 2000)")

    members = spark.range(2002).selectExpr(
        "id AS node", "1 AS size", "-id AS centrality", "7L AS bucket"
    )
    roots = dict(cluster_candidates(members, find_similar_pairs).collect())
    assert roots == {**dict.fromkeys(range(1, 2000), 0), 2001: 2000}
    assert comparison_counts == [2001, 2 * 2002]
