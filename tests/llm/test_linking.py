"""Tests for linking the members of a skewed bucket in tiles of bounded size."""

from pyspark.sql import functions as F

from staylens.llm import linking


def test_skewed_bucket_of_small_items_is_tiled_without_losing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 50)
    candidates_df = spark.range(600).selectExpr(
        "id AS node", "1 AS size", "0 AS centrality", "7 AS bucket"
    )
    max_tile_sizes = []

    def find_matches(tiles_df):
        max_tile_sizes.append(
            tiles_df.groupBy("tile", "is_probe").count().agg(F.max("count")).first()[0]
        )
        probes_df = tiles_df.filter("is_probe").selectExpr(
            "tile", "node % 300 AS kind", "label AS a"
        )
        targets_df = tiles_df.filter("NOT is_probe").selectExpr(
            "tile", "node % 300 AS kind", "label AS b"
        )
        return probes_df.join(targets_df, ["tile", "kind"]).select("a", "b")

    roots = dict(linking.cluster_candidates(candidates_df, find_matches).collect())
    assert roots == {node + 300: node for node in range(300)}
    assert max(max_tile_sizes) < 100
