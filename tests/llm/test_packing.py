"""Tests for best-fit-decreasing packing against a linear scan, and lossless file round trips."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staylens.llm import byte_bpe, packing, queries
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_records,
    get_physical_plan,
    with_clashing_columns,
)

END_TOKEN_ID = 99
LAYOUT = packing.PackingConfig(end_id=END_TOKEN_ID, length=8, shard_tokens=64)


def tokens(spark, records):
    return spark.createDataFrame(
        records, "doc_id bigint, token_ids array<int>"
    ).coalesce(1)


def extract_segments(sequences) -> list[tuple]:
    segments = []
    for row in sequences:
        assert row.cu_seqlens[0] == 0 and row.cu_seqlens[-1] == row.n_tokens
        assert set(row.input_ids[row.n_tokens :]) <= {END_TOKEN_ID}
        spans = pairwise(row.cu_seqlens)
        for doc_id, offset, (start, end) in zip(row.doc_ids, row.doc_offsets, spans):
            assert row.position_ids[start:end] == list(range(end - start))
            segments.append((doc_id, offset, tuple(row.input_ids[start:end])))
    return segments


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    length, sizes = case
    free_capacities = []
    for size in sorted(sizes, reverse=True):
        candidates = [capacity for capacity in free_capacities if capacity >= size]
        if candidates:
            free_capacities.remove(min(candidates))
        free_capacities.append(min(candidates, default=length) - size)
    rows = packing.best_fit_decreasing(sizes, length)
    assert sorted(item for row in rows for item in row) == list(range(len(sizes)))
    assert sorted(length - sum(sizes[item] for item in row) for row in rows) == sorted(
        free_capacities
    )


def test_packs_expected_sequences_without_shuffle(spark):
    df = tokens(spark, [(1, [1] * 10), (2, [2] * 4), (3, [3] * 5), (4, [4])])
    packed_df = packing.pack(df, LAYOUT)
    assert "Exchange" not in get_physical_plan(packed_df)
    assert [tuple(row[3:]) for row in packed_df.collect()] == [
        ([1] * 8, [0, 1, 2, 3, 4, 5, 6, 7], [0, 8], [1], [0]),
        (
            [3, 3, 3, 3, 3, END_TOKEN_ID, 4, END_TOKEN_ID],
            [0, 1, 2, 3, 4, 5, 0, 1],
            [0, 6, 8],
            [3, 4],
            [0, 0],
        ),
        (
            [2, 2, 2, 2, END_TOKEN_ID, 1, 1, END_TOKEN_ID],
            [0, 1, 2, 3, 4, 0, 1, 2],
            [0, 5, 8],
            [2, 1],
            [0, 8],
        ),
    ]


def test_handles_edge_case_rows(spark):
    records = [(1, None), (2, []), (None, [5]), (3, [None, 70_000]), (4, [6]), (4, [6])]
    df = with_clashing_columns(tokens(spark, records), "shard", "row", "input_ids")
    assert Counter(extract_segments(packing.pack(df, LAYOUT).collect())) == {
        (1, 0, (END_TOKEN_ID,)): 1,
        (2, 0, (END_TOKEN_ID,)): 1,
        (None, 0, (5, END_TOKEN_ID)): 1,
        (3, 0, (70_000, END_TOKEN_ID)): 1,
        (4, 0, (6, END_TOKEN_ID)): 2,
    }


def test_file_round_trip_preserves_tokens_and_splits_only_overlong_documents(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    tokens_by_doc = {
        n: rng.integers(0, 90, size).tolist()
        for n, size in enumerate([*range(20), 500])
    }
    df = tokens(spark, list(tokens_by_doc.items()))
    output_dir = tmp_path / "packed 100%"
    manifest = packing.write_packed(df, LAYOUT, str(output_dir)).collect()
    assert sum(entry.tokens for entry in manifest) == sum(
        len(ids) + 1 for ids in tokens_by_doc.values()
    )
    matrix = np.load(output_dir / f"{manifest[0].shard}.ids.npy", mmap_mode="r")
    assert (matrix.dtype, matrix.shape) == (np.uint16, (manifest[0].sequences, 8))

    # Simulate an orphaned shard from a failed task attempt, using dummy content.
    (output_dir / "000000-0000-orphan.ids.npy").write_bytes(b"not a matrix")
    stored = packing.read_packed(spark, str(output_dir)).collect()
    assert sorted(stored) == sorted(packing.pack(df, LAYOUT).collect())
    restored = defaultdict(list)
    for doc_id, offset, ids in sorted(extract_segments(stored)):
        assert offset == len(restored[doc_id]) and offset % 8 == 0
        restored[doc_id] += ids
    assert restored == {
        doc_id: [*ids, END_TOKEN_ID] for doc_id, ids in tokens_by_doc.items()
    }


def test_packing_text_matches_packing_pretokenized_input(spark):
    vocabulary = queries.byte_vocabulary()
    config = packing.PackingConfig(end_id=vocabulary.size, length=512)
    documents_df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_records()), "token_ids"
    ).coalesce(1)
    expected_df = packing.pack(
        byte_bpe.encode(documents_df, vocabulary, offsets=False), config
    )
    assert (
        packing.pack(documents_df, config, vocabulary).collect()
        == expected_df.collect()
    )
    assert packing.pack(documents_df.limit(0), config, vocabulary).collect() == []


def test_packed_corpus_decodes_to_original_documents(spark, sample_dir):
    vocabulary = queries.byte_vocabulary()
    segments_by_doc = defaultdict(dict)
    for row in (
        queries.packed_sequences(spark, sample_dir).drop("position_ids").collect()
    ):
        for doc_id, offset, span in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens)
        ):
            segments_by_doc[doc_id][offset] = row.input_ids[slice(*span)]
    ids = [
        [token for offset in sorted(segments) for token in segments[offset]]
        for segments in segments_by_doc.values()
    ]
    documents = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert dict(zip(segments_by_doc, vocabulary.decode(pa.array(ids)).to_pylist())) == {
        doc_id: (text or "").encode() for doc_id, text in documents
    }


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        packing.write_packed(tokens(spark, []), LAYOUT, str(tmp_path)).collect() == []
    )
    assert packing.read_packed(spark, str(tmp_path)).collect() == []


def test_config_rejects_zero_sequence_length():
    with pytest.raises(ValueError, match="length"):
        packing.PackingConfig(END_TOKEN_ID, length=0)
