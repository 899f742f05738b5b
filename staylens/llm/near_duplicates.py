"""Exact and near-duplicate detection using weighted MinHash over TF-IDF shingles.

Exact duplicates are removed first, so later stages process each text once. Frequent shingles get
low weights, so shared boilerplate does not make two documents duplicates. Edited shingles weigh no
more than the bulk of their text, so large groups of duplicates cluster as reliably as small ones.
LSH banding generates candidates, exact weighted Jaccard similarity verifies them, and the
connected components of the verified pairs form the duplicate classes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.rates import zero_if_null
from staylens.llm.batches import text_or_empty
from staylens.llm.linking import cluster_candidates
from staylens.llm.shingle_weights import map_vectors
from staylens.llm.weighted_minhash import SKETCH_SCHEMA, WeightedMinHash
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize


def _with_id_and_digest(documents: DataFrame, *columns: Column) -> DataFrame:
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), digest, *columns
    )


def _select_representatives(
    df: DataFrame, class_lookup: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Return the rows not in `class_lookup`, and one row per text whose id is its `class_id`."""
    singletons = class_lookup.join_to(df, ["digest"], "left_anti")
    members = class_lookup.join_to(df, ["digest"], "inner")
    representatives = members.filter(
        F.col("doc_id").eqNullSafe(F.col("class_id"))
    ).drop("class_id")
    return singletons, representatives.dropDuplicates(["digest"])


def _find_duplicate_texts(documents: DataFrame, minhash: WeightedMinHash) -> Lookup:
    """Map `digest` to `class_id` for repeated texts and near-duplicates of a lower-id text."""
    text_sizes = _with_id_and_digest(
        documents, zero_if_null(F.octet_length("text")).alias("bytes")
    )
    text_stats = materialize(
        text_sizes.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
        )
    )
    is_repeated = F.col("copies") > 1
    exact_duplicates = Lookup(
        text_stats.filter(is_repeated).select("digest", F.col("node").alias("class_id"))
    )
    docs_with_id = _with_id_and_digest(documents, text_or_empty().alias("text")).filter(
        F.col("doc_id").isNotNull()
    )
    singletons, representatives = _select_representatives(
        docs_with_id, exact_duplicates
    )
    # Spark reuses a shuffle over materialized rows, but not one over `dropDuplicates` of texts.
    distinct_texts = singletons.unionByName(
        materialize(representatives)
    ).withColumnRenamed("doc_id", "node")
    totals = text_stats.filter(F.col("node").isNotNull()).agg(
        F.count("*"), zero_if_null(F.sum("bytes"))
    )
    sketches = materialize(
        map_vectors(
            distinct_texts,
            *totals.first(),
            minhash.width,
            minhash.sketch,
            SKETCH_SCHEMA
        )
    )

    def compare(tiles: DataFrame) -> DataFrame:
        sketches_by_tile = tiles.join(sketches, "node").groupBy("tile")
        return sketches_by_tile.applyInArrow(
            lambda tile: minhash.links(tile), "a bigint, b bigint"
        )

    candidates = sketches.select(
        "node",
        F.size("shingles").alias("size"),
        "centrality",
        F.explode("bands").alias("bucket"),
    )
    clustered = text_stats.join(cluster_candidates(candidates, compare), "node", "left")
    duplicates = clustered.filter(is_repeated | F.col("root").isNotNull())
    return Lookup(
        duplicates.select("digest", F.coalesce("root", "node").alias("class_id"))
    )


def assign_duplicate_classes(
    documents: DataFrame, minhash: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in the class) and `is_duplicate` for each row.

    Case and punctuation are ignored, and document frequencies count distinct texts. A text shorter
    than a shingle becomes a single shingle. Texts with no words only match exact duplicates, and
    null is treated as empty. Each text is identified by its smallest id: texts with the same
    smallest id share a class, and a text with only null ids matches only exact duplicates and gets
    a null class. Duplicate input rows are preserved.
    """
    members = _find_duplicate_texts(documents, minhash).join_to(
        _with_id_and_digest(documents), ["digest"]
    )
    class_id = F.coalesce("class_id", "doc_id")
    is_duplicate = ~F.col("doc_id").eqNullSafe(class_id)
    return members.select(
        "doc_id", class_id.alias("class_id"), is_duplicate.alias("is_duplicate")
    )


def drop_duplicates(
    documents: DataFrame, minhash: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping all columns. Identical rows appear once."""
    rows = _with_id_and_digest(documents, F.struct("*").alias("row"))
    singletons, representatives = _select_representatives(
        rows, _find_duplicate_texts(documents, minhash)
    )
    return singletons.unionByName(representatives).select("row.*")
