"""Tests for weighted MinHash deduplication, with a brute-force pairwise reference."""

import math
import re
from collections import Counter
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from staylens.llm.code_points import mix64
from staylens.llm.near_duplicates import drop_duplicates, assign_duplicate_classes
from staylens.llm.weighted_minhash import consistent_weighted_samples
from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    make_edge_case_records,
    generate_text,
    with_clashing_columns,
    generate_words,
)


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    counts = {text: count_shingles(text) for text in texts.values()}
    doc_freq = Counter(
        shingle for term_freq in counts.values() for shingle in term_freq
    )

    def compute_tf_idf(term_freq: Counter) -> Counter:
        min_doc_freq = min(median(doc_freq[s] for s in term_freq), len(counts) / 4)
        idf = {
            s: 1 + math.log((1 + len(counts)) / (1 + max(doc_freq[s], min_doc_freq)))
            for s in term_freq
        }
        return Counter(
            {shingle: count * idf[shingle] for shingle, count in term_freq.items()}
        )

    def is_similar(a: Counter, b: Counter) -> bool:
        return not a.keys().isdisjoint(b) and (a & b).total() >= 0.8 * (a | b).total()

    vectors = {text: compute_tf_idf(term_freq) for text, term_freq in counts.items()}
    pairs = combinations(texts, 2)
    edges = [
        (a, b) for a, b in pairs if is_similar(vectors[texts[a]], vectors[texts[b]])
    ]
    return find_connected_components(texts, edges)


@pytest.mark.parametrize("size", [3, 700])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    features = mix64(np.arange(1, size + 1, dtype=np.uint64))
    weights_a = rng.uniform(0.2, 20, size)
    weights_b = weights_a * rng.uniform(0.4, 1.6, size)
    collisions = consistent_weighted_samples(
        features, weights_a, 4000
    ) == consistent_weighted_samples(features, weights_b, 4000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)


def test_shared_boilerplate_does_not_cause_false_positives(spark):
    boilerplate = generate_text(0, 200)
    records = [(n, f"{boilerplate} {generate_text(n, 15)}") for n in range(1, 80)]
    reformatted_record = (99, records[0][1].upper().replace(" ", ", "))
    duplicates_df = assign_duplicate_classes(
        make_documents_df(spark, [*records, reformatted_record])
    ).filter("is_duplicate")
    assert [tuple(row) for row in duplicates_df.collect()] == [(99, 1, True)]


def test_duplicate_detection_is_independent_of_cluster_size(spark):
    def make_variant(cluster_id: int, doc_id: int, num_edits: int) -> str:
        words = generate_words(cluster_id, 204)
        for edit in range(num_edits):
            words[5 + 30 * edit + doc_id % 25] = f"edit{doc_id}"
        return " ".join(words)

    # Jaccard similarity with the original is 180 / 220 after four edits and 175 / 225 after five.
    duplicates = {n: 0 for n in range(1, 150)} | {201: 200}
    records = [
        (n, make_variant(cluster_id, n, 4)) for n, cluster_id in duplicates.items()
    ]
    records += [
        (0, generate_text(0, 204)),
        (200, generate_text(200, 204)),
        (300, make_variant(0, 300, 5)),
    ]
    records += [(n, generate_text(n, 10)) for n in range(1000, 2000)]
    duplicates_df = assign_duplicate_classes(make_documents_df(spark, records)).filter(
        "is_duplicate"
    )
    assert {row.doc_id: row.class_id for row in duplicates_df.collect()} == duplicates


def test_handles_edge_case_rows(spark):
    records = [
        *make_edge_case_records(),
        (20, generate_text(8, 29_000)),
        (21, "Two words"),
        (22, "two, WORDS!"),
    ]
    clashing_columns = ("digest", "class_id", "node", "row", "block")
    df = with_clashing_columns(make_documents_df(spark, records), *clashing_columns)
    duplicates = {2: 1, 20: 8, 22: 21}
    expected = [
        (doc_id, duplicates.get(doc_id, doc_id), doc_id in duplicates)
        for doc_id, _ in records
    ]
    assert Counter(map(tuple, assign_duplicate_classes(df).collect())) == Counter(
        expected
    )
    deduplicated_df = drop_duplicates(df)
    assert deduplicated_df.columns == df.columns
    unique_records = {record for record in records if record[0] not in duplicates}
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        unique_records
    )


def test_handles_empty_input(spark):
    assert assign_duplicate_classes(make_documents_df(spark, [])).collect() == []
