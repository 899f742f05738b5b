"""Tests for spot signatures and matching against a pure Python pairwise reference."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from staylens.llm.spot_signatures import (
    SpotSigs,
    compute_fingerprints,
    assign_match_classes,
)
from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    make_near_duplicate_texts,
    make_edge_case_records,
    with_clashing_columns,
)

SENTENCES = [
    "At a rally to kick off a weeklong campaign for the South Carolina primary",
    "HOME | NEWS | At a rally, to kick off a weeklong campaign for the South Carolina primary!",
    "At a rally to kick off a short campaign for the South Carolina",
    "the the of",
    "no anchors here whatsoever",
    "no anchors here either",
    "",
]


def compute_reference_signatures(text: str, spots: SpotSigs) -> set[tuple]:
    words = re.findall(r"\w+", text.lower())
    anchor_positions = [
        i for i, word in enumerate(words) if word in spots.anchors
    ] or range(len(words))
    following_words = {
        i: [word for word in words[i + 1 :] if word not in spots.anchors]
        for i in anchor_positions
    }
    step = spots.distance
    return {
        (words[i], *rest[step - 1 :: step][: spots.chain_length])
        for i, rest in following_words.items()
    }


def jaccard_similarity(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else 1.0


@pytest.mark.parametrize("spots", [SpotSigs(), SpotSigs(chain_length=3, distance=2)])
def test_fingerprints_match_reference_signatures(spark, natively, spots):
    pairs = [(a, b) for a in SENTENCES for b in SENTENCES]
    df = make_documents_df(spark, [(n, a, b) for n, (a, b) in enumerate(pairs)])
    result_df = compute_fingerprints(
        df.withColumn("other", F.col("lang")), spots, against=["other"]
    )
    columns = (
        "doc_id",
        "fingerprint",
        "other_fingerprint",
        "near_other",
        "matches_other",
    )
    for doc_id, fingerprint, other_fingerprint, similarity, is_match in natively(
        result_df.select(*columns)
    ):
        a, b = (compute_reference_signatures(text, spots) for text in pairs[doc_id])
        assert (len(fingerprint.split()), fingerprint == other_fingerprint) == (
            len(a),
            a == b,
        )
        assert (similarity, is_match) == (
            jaccard_similarity(a, b),
            jaccard_similarity(a, b) >= 0.8,
        )


def test_classes_match_brute_force(spark, natively):
    texts = {
        n: re.sub(r"\bth\w+", "the", text)
        for n, text in make_near_duplicate_texts().items()
    }
    base_words = next(iter(texts.values())).split()
    texts |= {
        2000 + length: " ".join(base_words[:length]) for length in range(20, 160, 12)
    }
    signatures = {
        n: compute_reference_signatures(text, SpotSigs()) for n, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(signatures, 2)
        if jaccard_similarity(signatures[a], signatures[b]) >= 0.8
    ]
    expected = find_connected_components(texts, edges)
    assert 12 < len(set(expected.values())) < len(texts) - 30
    assert (
        dict(
            natively(
                assign_match_classes(make_documents_df(spark, list(texts.items())))
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark, natively):
    clashing_columns = ("fingerprint", "signatures", "digest", "node", "_text")
    df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_records()), *clashing_columns
    )
    fingerprints = natively(compute_fingerprints(df))
    assert [row[0] for row in fingerprints if not row[1]] == [1, 2, 3] and fingerprints[
        3
    ] == fingerprints[4]
    expected = [
        (doc_id, 1 if doc_id in (2, 3) else doc_id)
        for doc_id, _ in make_edge_case_records()
    ]
    assert Counter(natively(assign_match_classes(df))) == Counter(expected)
    assert natively(assign_match_classes(df.limit(0))) == []
    assert natively(compute_fingerprints(df.limit(0))) == []
