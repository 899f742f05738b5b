"""Document fingerprinting with spot signatures, implemented in pure Spark SQL.

Stopwords are frequent in body text and rare in menus and ads. A spot signature is a stopword anchor
plus the chain of content words that follows it (Theobald et al., "SpotSigs", 2008), and a
fingerprint is the set of a text's signatures. Similar sets must have similar lengths, so
fingerprints are partitioned by length and most comparisons are pruned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.linking import cluster_candidates
from staylens.llm.words import let, split_words
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
STOPWORDS = (
    *"a an and are as at be by for from has have in is it of on that the this to was with".split(),
    *"auf das dem den der des die ein eine für ist mit nicht sich und von zu".split(),
    *"avec dans de du en est et la le les pour que qui sur un une".split(),
    *"con del el es las los para por se su una y".split(),
)


@dataclass(frozen=True)
class SpotSigs:
    """SpotSigs settings. A chain is `chain_length` content words, each `distance`-th after an anchor.

    Fingerprints match if their Jaccard similarity is at least `threshold`.
    """

    anchors: tuple[str, ...] = STOPWORDS
    chain_length: int = 2
    distance: int = 1
    threshold: float = 0.8

    def __post_init__(self):
        if min(self.chain_length, self.distance) < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "chain_length and distance must be positive, and threshold in (0, 1)"
            )

    def signatures(self, text: Column | str) -> Column:
        """Return the full text's sorted, distinct 64-bit signatures, ignoring case and punctuation.

        Chains are truncated at the end of the text. If a text has no anchors, every word is used
        as one. A text that is null or has no words yields no signatures.
        """

        def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
            offsets = range(
                self.distance - 1, self.distance * self.chain_length, self.distance
            )
            return F.xxhash64(
                anchor, *[F.get(content_words, start + offset) for offset in offsets]
            )

        def extract_signatures(words: Column) -> Column:
            anchor_positions = F.transform(
                words, lambda word, i: F.when(word.isin(*self.anchors), i)
            )

            def hash_all_chains(content_words: Column) -> Column:
                # The n-th anchor, at position p, is preceded by p - n content words.
                anchored = F.transform(
                    F.array_compact(anchor_positions),
                    lambda p, n: hash_chain(words[p], content_words, p - n),
                )
                fallback = F.transform(
                    content_words,
                    lambda word, i: hash_chain(word, content_words, i + 1),
                )
                return F.when(
                    F.size(content_words) < F.size(words), anchored
                ).otherwise(fallback)

            return let(
                F.filter(words, lambda word: ~word.isin(*self.anchors)), hash_all_chains
            )

        return F.sort_array(
            F.array_distinct(let(split_words(text), extract_signatures))
        )

    def length_partition(self, signatures: Column | str) -> Column:
        """Return the length partition. Matching fingerprints fall in the same or adjacent ones."""
        width = math.log(1 / self.threshold) * (1 + 1e-9)
        return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / width).cast(
            "int"
        )

    def matches(self, left: Column, right: Column) -> Column:
        """Return whether two fingerprints match, applying a length filter before intersecting."""
        sizes = F.size(left), F.size(right)
        passes_length_filter = (
            F.least(*sizes) >= F.greatest(*sizes) * self.threshold - 1e-9
        )
        return passes_length_filter & (
            jaccard_similarity(left, right) >= self.threshold
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints, or 1 if both are empty."""

    def divide_by_union(overlap: Column) -> Column:
        return F.coalesce(
            F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(1.0)
        )

    return let(F.size(F.array_intersect(left, right)), divide_by_union)


def format_fingerprint(signatures: Column | str) -> Column:
    """Format a fingerprint as a string of space-separated hexadecimal signatures."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def compute_fingerprints(
    documents: DataFrame,
    spot_sigs: SpotSigs = SpotSigs(),
    against: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns with the `fingerprint` and `length_partition` of its `text`.

    Each text column X in `against`, such as another revision, adds `X_fingerprint`, the Jaccard
    similarity `near_X` and the length-filtered match flag `matches_X`. A text that is null or has
    no words gets an empty fingerprint. Duplicate input rows are preserved. No shuffle is needed.
    """
    text_columns = ["text", *against]
    with_signatures = documents.select(
        *keep, *[spot_sigs.signatures(name).alias(f"_{name}") for name in text_columns]
    )
    text_signatures = F.col("_text")
    columns = {
        "fingerprint": format_fingerprint(text_signatures),
        "length_partition": spot_sigs.length_partition(text_signatures),
    }
    for name in against:
        other_signatures = F.col(f"_{name}")
        columns[f"{name}_fingerprint"] = format_fingerprint(other_signatures)
        columns[f"near_{name}"] = jaccard_similarity(text_signatures, other_signatures)
        columns[f"matches_{name}"] = spot_sigs.matches(
            text_signatures, other_signatures
        )
    return with_signatures.withColumns(columns).drop(
        *[f"_{name}" for name in text_columns]
    )


def _build_prefix_index(fingerprints: DataFrame, spot_sigs: SpotSigs) -> DataFrame:
    """Bucket each fingerprint by its rarest signatures and length partition (prefix filtering).

    Under a global signature order, matching fingerprints share a signature among their first
    size - ceil(threshold * size) + 1. Unshared signatures sort first and need no bucket.
    """
    with_sizes = fingerprints.withColumns(
        {
            "size": F.size("signatures"),
            "partition": spot_sigs.length_partition("signatures"),
        }
    )
    postings = with_sizes.select(
        "node", "size", "partition", F.explode("signatures").alias("signature")
    )
    shared_signatures = Lookup(
        postings.groupBy("signature").count().filter(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ]
    by_node = shared_signatures.join_to(postings, ["signature"], "inner").groupBy(
        "node", "size", "partition"
    )
    prefix_length = (
        F.size("shared")
        - F.ceil(F.col("size") * spot_sigs.threshold - 1e-9).cast("int")
        + 1
    )
    prefixes = by_node.agg(rarest_first.alias("shared")).select(
        "node",
        "size",
        "partition",
        (F.size("shared") / F.col("size")).alias("centrality"),
        F.explode(F.slice("shared", 1, F.greatest(prefix_length, F.lit(0)))).alias(
            "signature"
        ),
    )
    buckets = [
        F.xxhash64("signature", F.col("partition") + offset) for offset in (0, 1)
    ]
    bucket = F.explode(F.array(*buckets)).alias("bucket")
    return prefixes.select("node", "size", "centrality", bucket)


def assign_match_classes(
    documents: DataFrame, spot_sigs: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id among its transitive matches.

    The result is exact. Identical fingerprints are compared once, under their smallest id, and all
    texts that are null or have no words form one class. Fingerprints with only null ids get a null
    class, and those with the same smallest id share a class. Duplicate input rows are preserved.
    """
    with_signatures = documents.select(
        "doc_id", spot_sigs.signatures("text").alias("signatures")
    )
    with_signatures = materialize(
        with_signatures.withColumn(
            "digest", F.unhex(F.md5(format_fingerprint("signatures")))
        )
    )
    deduplicated = with_signatures.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("signatures").alias("signatures")
    )
    fingerprints = materialize(deduplicated.filter(F.col("node").isNotNull()))

    def compare(tiles: DataFrame) -> DataFrame:
        probes = tiles.filter("is_probe").selectExpr(
            "tile", "node AS probe", "label AS a"
        )
        targets = tiles.filter("NOT is_probe").selectExpr(
            "tile", "node AS target", "label AS b"
        )
        pairs = (
            probes.join(targets, "tile")
            .filter(F.col("a") != F.col("b"))
            .drop("tile")
            .distinct()
        )
        for side in ("probe", "target"):
            pairs = pairs.join(
                fingerprints.selectExpr(f"node AS {side}", f"signatures AS of_{side}"),
                side,
            )
        return pairs.filter(
            spot_sigs.matches(F.col("of_probe"), F.col("of_target"))
        ).select("a", "b")

    roots = cluster_candidates(
        materialize(_build_prefix_index(fingerprints, spot_sigs)), compare
    )
    class_id = F.coalesce("root", "node").alias("class_id")
    class_lookup = Lookup(
        fingerprints.join(roots, "node", "left").select("digest", class_id)
    )
    return class_lookup.join_to(
        with_signatures.select("doc_id", "digest"), ["digest"]
    ).drop("digest")
