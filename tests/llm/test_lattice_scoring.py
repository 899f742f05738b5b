"""Tests comparing lattice sums with brute-force enumeration, and baseline scores with SQL."""

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.llm import lattice_scoring, queries, sql
from staylens.llm.lattice import Lattice, PieceTrie
from staylens.llm.lattice_scoring import UnigramModel, score_documents
from staylens.llm.vocabularies import Piece, read_pieces, get_tokenizer_path
from staylens.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_records,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

TOKEN_BYTES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abb", b"bbbb"]
LOG_PROBS = np.log(np.arange(1, 10) / 45)


def enumerate_segmentations(remaining: bytes):
    if not remaining:
        yield []
    for token_id, token in enumerate(TOKEN_BYTES):
        if remaining.startswith(token):
            yield from (
                [token_id, *tail]
                for tail in enumerate_segmentations(remaining[len(token) :])
            )


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.from_pieces(
        read_pieces(get_tokenizer_path(queries.PIECES_FILE))
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=6))
def test_marginals_and_expected_counts_match_brute_force(words):
    marginals = []
    expected_counts = np.zeros(len(LOG_PROBS))
    for count, word in enumerate(words, start=1):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        weights = np.array([np.exp(LOG_PROBS[path].sum()) for path in paths])
        marginals.append(np.log(weights.sum()))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight / weights.sum())
    lattice = Lattice(pa.array(words), PieceTrie(TOKEN_BYTES))
    assert lattice.log_marginals(LOG_PROBS) == pytest.approx(marginals)
    assert lattice.expected_uses(
        LOG_PROBS, np.arange(1, len(words) + 1)
    ) == pytest.approx(expected_counts)


def test_unigram_scores_are_unchanged_without_adaptation(spark):
    piece_probs = {b" ": 0.25, b"a": 0.25, b" a": 0.5, b"z": 1e-30}
    unigram_model = UnigramModel.from_pieces(
        [Piece(piece, math.log(p)) for piece, p in piece_probs.items()]
    )
    (row,) = score_documents(
        make_documents_df(spark, [(1, "A \n a")]), unigram_model, F.lit(False), 0
    ).collect()
    word_prob = 0.5 * 0.999 + (0.25 * 0.999) ** 2
    assert row.score == pytest.approx(math.log10(word_prob**2 * 0.001))
    assert row[:5] == (1, False, 3, 3, 3)
    assert row.base_score == pytest.approx(math.log10((2.5 / 4.5) ** 2 * 1.5 / 4.5))


def test_baseline_matches_sql_regardless_of_broadcast_size(
    spark, sample_dir, monkeypatch
):
    scores_df = materialize(queries.lattice_scores(spark, sample_dir))
    documents_df = queries.read_table(spark, sample_dir, "documents")
    connection = duckdb.connect()
    connection.register(
        "documents", documents_df.withColumn("held_out", queries.held_out(5)).toArrow()
    )
    assert_same_rows(
        scores_df.drop("score").collect(), connection.sql(sql.WORD_BASELINE).fetchall()
    )
    monkeypatch.setattr(lattice_scoring, "FREQUENT_WORD_BYTES", 2000)
    assert_same_rows(
        queries.lattice_scores(spark, sample_dir).collect(), scores_df.collect()
    )


def test_adaptation_improves_held_out_scores_without_leakage(spark, model):
    training_records = [(n, generate_text(n, 200)) for n in range(20)]
    fluent_text = generate_text(99, 200)

    def compute_scores(held_out: list[str], passes: int) -> dict:
        df = make_documents_df(
            spark, [*training_records, *enumerate(held_out, start=100)]
        )
        scores_df = score_documents(df, model, F.col("doc_id") >= 100, passes)
        return dict(scores_df["doc_id", "score"].collect())

    adapted = compute_scores([fluent_text, fluent_text[::-1]], 1)
    unadapted = compute_scores([fluent_text], 0)
    assert adapted[100] > unadapted[100] + 100 and adapted[100] > adapted[101] + 100
    assert compute_scores([fluent_text], 1)[100] == pytest.approx(
        adapted[100], rel=1e-12
    )


def test_handles_edge_case_rows(spark, model):
    df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_records()),
        "score",
        "held_out",
        "word",
        "row",
    )
    scored = score_documents(df, model, F.col("doc_id") == 9).collect()
    expected = [
        (doc_id, len((text or "").split()) + 1)
        for doc_id, text in make_edge_case_records()
    ]
    assert Counter((row.doc_id, row.n_tokens) for row in scored) == Counter(expected)
    assert all(
        -math.inf < row.score < 0 and row.held_out == (row.doc_id == 9)
        for row in scored
    )
    assert len({row.score for row in scored if row.n_tokens == 1}) == 1


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert (
        score_documents(make_documents_df(spark, []), model, F.lit(False)).collect()
        == []
    )
    (row,) = score_documents(
        make_documents_df(spark, [(1, "a b")]), model, F.lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0))
