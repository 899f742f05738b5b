"""Detect benchmark items in documents with MinHash containment search, using only Spark SQL.

A short item inside a long document has a very low Jaccard similarity, so the metric used here is
containment: the fraction of the item's shingles that appear in the document. Items are partitioned
by size. Each partition has its own bottom-k MinHash sketch length, which exceeds the number of
shingles a contained item may be missing, so there are no false negatives. A document's sketch is
its hashes up to the maximum sketch value of the partitions whose items it is long enough to
contain. Only documents whose sketch overlaps an item's are verified against all shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.rates import zero_if_null
from staylens.llm.grouping import with_group_aggregates
from staylens.llm.words import split_words
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize

# Duplicate texts share one join key.
_TEXT_KEY = "_text_key"
# Sketch values beyond the allowed misses, so a single chance match does not produce a candidate.
_EXTRA_SKETCH_HITS = 2


@dataclass(frozen=True)
class ContainmentRule:
    """A match requires at least a `threshold` fraction of an item's `width`-word shingles."""

    threshold: float = 0.8
    width: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError("threshold must lie in (0, 1] and width must be positive")

    def needed(self, size: Column) -> Column:
        """Return the minimum number of matching shingles for an item with `size` shingles."""
        return F.ceil(size * self.threshold - 1e-9)


def _with_text_key(df: DataFrame) -> DataFrame:
    return df.withColumn(_TEXT_KEY, F.xxhash64("text"))


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per `shingle` of each text, with the text's shingle count in `places`."""
    tokenized = texts.select(_TEXT_KEY, split_words("text").alias("words"))
    num_shingles = F.greatest(F.size("words") - width + 1, F.lit(1))
    exploded = tokenized.select(
        "*", F.explode_outer(F.sequence(F.lit(1), num_shingles)).alias("place")
    )
    shingle = F.xxhash64(F.slice("words", F.col("place"), width))
    # Referencing `place` prevents predicate pushdown, which would tokenize each text again.
    non_empty = exploded.filter(F.col("place") <= F.size("words"))
    return non_empty.select(
        _TEXT_KEY, num_shingles.alias("places"), shingle.alias("shingle")
    )


def _sketch_benchmark_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return each distinct `item` with its `shingles`, size `partition` and `sketch`.

    Shingles shared by many items, such as a question template, are added to a sketch last.
    Otherwise every document with that phrase would be a candidate for all of those items.
    """
    item_shingles = _explode_shingles(_with_text_key(benchmark), rule.width).select(
        F.col(_TEXT_KEY).alias("item"), "shingle"
    )
    shingle_counts = with_group_aggregates(
        item_shingles.distinct(), ["shingle"], "item", holders=(F.sum, F.lit(1))
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    items = shingle_counts.groupBy("item").agg(
        sorted_shingles.alias("shingles"), F.count("*").alias("size")
    )
    partition = F.ceil(F.log2("size"))
    max_size = F.pow(2, partition)
    sketch_length = (max_size - rule.needed(max_size) + _EXTRA_SKETCH_HITS).cast("int")
    return items.withColumns(
        {"partition": partition, "sketch": F.slice("shingles", 1, sketch_length)}
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the (text, item) pairs whose sketches overlap enough for containment to be possible."""
    size = F.col("size")
    partition_bounds = items.groupBy("partition").agg(
        F.min(rule.needed(size)), F.max(F.array_max("sketch"))
    )
    in_sketch = F.lit(False)
    for _, min_shingles, max_hash in partition_bounds.collect():
        in_sketch |= (F.col("places") >= min_shingles) & (F.col("shingle") <= max_hash)
    min_hits = (F.size("sketch") - (size - rule.needed(size))).alias("least_hits")
    sketch_index = Lookup(
        items.select("item", min_hits, F.explode("sketch").alias("shingle"))
    )
    hits = sketch_index.join_to(
        _explode_shingles(texts, rule.width).filter(in_sketch), ["shingle"], "inner"
    )
    hit_counts = hits.groupBy(_TEXT_KEY, "item", "least_hits").agg(
        F.count_distinct("shingle").alias("hits")
    )
    return hit_counts.filter(F.col("hits") >= F.col("least_hits")).select(
        _TEXT_KEY, "item"
    )


def _find_contained_items(
    documents: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return each distinct text's key with the `item_id` and exact `containment` of its matches."""
    texts = _with_text_key(documents.select("text"))
    items = materialize(_sketch_benchmark_items(benchmark.select("text"), rule))
    candidates = materialize(_find_candidate_pairs(texts, items, rule))
    candidate_texts = Lookup(candidates.select(_TEXT_KEY).distinct()).join_to(
        texts, [_TEXT_KEY], "inner"
    )
    candidate_items = Lookup(items.select("item", "size", "shingles")).join_to(
        candidates, ["item"]
    )
    item_shingles = candidate_items.select(
        _TEXT_KEY, "item", "size", F.explode("shingles").alias("shingle")
    )
    text_shingles = _explode_shingles(
        candidate_texts.dropDuplicates([_TEXT_KEY]), rule.width
    )
    matches_by_pair = item_shingles.join(
        text_shingles, [_TEXT_KEY, "shingle"], "left_semi"
    ).groupBy(_TEXT_KEY, "item", "size")
    verified = matches_by_pair.count().filter(
        F.col("count") >= rule.needed(F.col("size"))
    )
    item_id_lookup = Lookup(
        _with_text_key(benchmark)
        .select(F.col(_TEXT_KEY).alias("item"), "item_id")
        .distinct()
    )
    containment = (F.col("count") / F.col("size")).alias("containment")
    return item_id_lookup.join_to(verified, ["item"], "inner").select(
        _TEXT_KEY, "item_id", containment
    )


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the matching `item_ids`.

    `benchmark` must have `item_id` and `text` columns. `containment` is the maximum over matching
    items, or 0 for a clean document. Case and punctuation are ignored. A text shorter than the
    shingle width forms a single shingle, so such an item only matches a document with exactly the
    same words. Null texts and texts without words never match. Duplicate documents are preserved,
    and duplicate items are listed once.
    """
    matches = _find_contained_items(documents, benchmark, rule).groupBy(_TEXT_KEY)
    summary = matches.agg(
        F.max("containment").alias("containment"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        Lookup(summary)
        .join_to(_with_text_key(documents).select("doc_id", _TEXT_KEY), [_TEXT_KEY])
        .select(
            "doc_id",
            F.col("containment").isNotNull().alias("contaminated"),
            zero_if_null("containment").alias("containment"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all columns."""
    contaminated_keys = Lookup(
        _find_contained_items(documents, benchmark, rule).select(_TEXT_KEY).distinct()
    )
    keyed_rows = documents.select(
        F.struct("*").alias("row"), F.xxhash64("text").alias(_TEXT_KEY)
    )
    return contaminated_keys.join_to(keyed_rows, [_TEXT_KEY], "left_anti").select(
        "row.*"
    )
