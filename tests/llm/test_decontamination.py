"""Tests for contamination detection against exact containment over all item-document pairs."""

import random
from collections import Counter

import duckdb
import pytest

from staylens.llm import queries, sql
from staylens.llm.decontamination import detect_contamination, drop_contaminated
from staylens.sources import lookup
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_records,
    generate_text,
    with_clashing_columns,
    generate_words,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).selectExpr("doc_id AS item_id", "text")


def compute_exact_contamination(docs, benchmark) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    connection.register("benchmark", benchmark.toArrow())
    return sorted(connection.sql(sql.BENCHMARK_CONTAMINATION).fetchall())


def test_query_matches_reference_sql(spark, sample_dir, natively):
    tables = [
        queries.read_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    ]
    actual = sorted(natively(queries.benchmark_contamination(spark, sample_dir)))
    assert actual == compute_exact_contamination(*tables) and any(
        row[1] for row in actual
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, lookup.BROADCAST_BYTES])
def test_detects_partial_copies_across_item_sizes(
    spark, natively, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    shared_prefix = generate_words(99, 6)
    items = [
        shared_prefix + generate_words(seed, size)
        for seed, size in enumerate([1, 3, 8, 14, 15, 33, 62, 63, 300])
    ]
    texts = []
    for doc_id in range(250):
        item = rng.choice(items)
        length = round(len(item) * rng.uniform(0.7, 1))
        start = rng.randint(0, len(item) - length)
        texts.append(
            " ".join(
                generate_words(500 + doc_id, rng.choice([0, 900]))
                + item[start:][:length]
            )
        )
    benchmark = make_benchmark_df(spark, [*enumerate(map(" ".join, items))])
    tables = make_documents_df(spark, [*enumerate(texts)]), benchmark
    actual = sorted(natively(detect_contamination(*tables)))
    assert (
        actual == compute_exact_contamination(*tables)
        and 80 < sum(row[1] for row in actual) < 220
    )


def test_containment_threshold_is_inclusive(spark, natively):
    item = generate_words(1, 14)
    docs = make_documents_df(
        spark, [(1, " ".join(item[:12]).upper()), (2, " ".join(item[:11]))]
    )
    actual = natively(
        detect_contamination(docs, make_benchmark_df(spark, [(7, ", ".join(item))]))
    )
    assert sorted(actual) == [(1, True, 0.8, [7]), (2, False, 0, [])]


def test_handles_edge_case_rows(spark, natively):
    docs = with_clashing_columns(
        make_documents_df(spark, make_edge_case_records()),
        "item",
        "words",
        "row",
        "_text_key",
    )
    leaked_items = [
        (1, generate_text(4, 20)),
        (1, generate_text(4, 20)),
        (2, generate_text(4, 20)),
        (None, generate_text(6, 9)),
    ]
    benchmark = make_benchmark_df(
        spark,
        [*leaked_items, (3, None), (4, "?"), (5, "12, 3"), (6, generate_text(8, 2))],
    )
    actual = natively(detect_contamination(docs, benchmark))
    assert len(actual) == len(make_edge_case_records())
    assert sorted((row[0], row[3]) for row in actual if row[1]) == [
        (4, [1, 2]),
        (4, [1, 2]),
        (5, []),
        (2**63 - 1, [5]),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    contaminated_texts = (generate_text(4, 30), generate_text(6, 30), "12 + 3")
    assert clean_docs.columns == docs.columns
    expected = [
        record
        for record in make_edge_case_records()
        if record[1] not in contaminated_texts
    ]
    assert Counter(row[:2] for row in natively(clean_docs)) == Counter(expected)


def test_handles_empty_tables(spark, natively):
    records = [(1, generate_text(1, 9))]
    empty_benchmark_result = detect_contamination(
        make_documents_df(spark, records), make_benchmark_df(spark, [])
    )
    assert natively(empty_benchmark_result) == [(1, False, 0, [])]
    assert (
        natively(
            detect_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, records)
            )
        )
        == []
    )
