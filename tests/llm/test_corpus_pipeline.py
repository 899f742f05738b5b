"""Tests for the pipeline on a synthetic corpus with known bad records for each filter stage."""

from collections import Counter

import pytest

import corpus_pipeline
from staylens.llm import byte_bpe, queries
from staylens.sources.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_QUESTION = generate_text(900, 30)
CLEAN_RECORDS = [
    (i, generate_text(i, 150, language), language)
    for i, language in enumerate([*SYLLABLES] * 4)
]
CLEAN_RECORDS += [
    (None, generate_text(20, 40), None),
    (21, generate_text(21, 30_000), None),
]
BAD_RECORDS_BY_STAGE = {
    "language_id": [
        (30, None, None),
        (31, "12 345 !!!", "north"),
        (32, " ".join(generate_text(32, 60, language) for language in SYLLABLES), None),
    ],
    "near_dedup": [
        CLEAN_RECORDS[0],
        (40, CLEAN_RECORDS[0][1], None),
        (41, f"{CLEAN_RECORDS[3][1]} thing", "north"),
    ],
    "decontamination": [
        (
            50,
            f"{generate_text(50, 400)} {BENCHMARK_QUESTION} {generate_text(51, 400)}",
            "north",
        )
    ],
}
RECORDS = [
    *CLEAN_RECORDS,
    *[
        record
        for bad_records in BAD_RECORDS_BY_STAGE.values()
        for record in bad_records
    ],
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark = make_documents_df(spark, [(1, BENCHMARK_QUESTION)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_filter_drops_only_its_bad_records_and_preserves_schema(spark, data_dir):
    docs = with_clashing_columns(
        make_documents_df(spark, RECORDS), "score", "others", "row", "a.b"
    )
    expected_dtypes = docs.dtypes
    expected_rows = Counter(RECORDS)
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        expected_rows -= Counter(BAD_RECORDS_BY_STAGE[name])
        assert (docs.dtypes, Counter(row[:3] for row in docs.collect())) == (
            expected_dtypes,
            expected_rows,
        )


def test_language_id_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents_df(spark, [(1, generate_text(1, 9)), (2, "123"), (3, None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.PIPELINE_STAGES[0][1](spark, docs, "").collect()
    ] == [1]


@pytest.mark.parametrize(("records", "kept"), [(RECORDS, CLEAN_RECORDS), ([], [])])
def test_output_tokens_decode_to_clean_documents(spark, data_dir, records, kept):
    make_documents_df(spark, records).write.parquet(f"{data_dir}/documents.parquet")
    tokens = corpus_pipeline.run(spark, data_dir)
    assert tokens.filter("is_lossless").count() == len(kept)
    decoded = byte_bpe.decode(tokens, queries.byte_vocabulary())
    assert dict(decoded["doc_id", "decoded_text"].collect()) == {
        doc_id: text for doc_id, text, _ in kept
    }
