"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing.

Documents are split only if they exceed the sequence length, and no tokens are dropped (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024). Each task packs its own partition into shards
of bounded size, which avoids a shuffle. A shard holds thousands of segments, so padding stays low.
"""

import hashlib
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import batches
from staylens.llm.byte_bpe import ByteBpe
from staylens.sources import files

SEQUENCE_SCHEMA = """shard string, row int, n_tokens int, input_ids array<int>, position_ids array<int>,
    cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"""
MANIFEST_SCHEMA = "shard string, sequences bigint, segments bigint, tokens bigint"

_TEXT_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. `end_id` is both the end-of-document and the padding token."""

    end_id: int
    length: int = 2048
    shard_tokens: int = 1 << 22

    def __post_init__(self):
        if not 0 < self.length <= self.shard_tokens:
            raise ValueError("length must lie between 1 and shard_tokens")


class Segment(NamedTuple):
    """A contiguous span of a document's tokens, starting at `offset`, packed into one sequence."""

    doc_id: int | None
    offset: int
    ids: np.ndarray


class Shard(NamedTuple):
    """Packed sequences. Row r holds the segments `row_segments[r]` to `row_segments[r + 1]`."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    row_segments: np.ndarray
    segment_ends: np.ndarray
    doc_ids: np.ndarray
    doc_id_is_null: np.ndarray
    doc_offsets: np.ndarray


class CapacityTree:
    """Segment tree that indexes open sequences by remaining capacity, with one leaf per value."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, capacity: int) -> None:
        """Add a sequence that can hold `capacity` more tokens."""
        self._rows[capacity].append(row)
        self._refresh(capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit (row, capacity) for `size`, or return None if no row has enough space."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def _refresh(self, capacity: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        value = capacity if self._rows[capacity] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Return the item indices per row, placing items largest first in the fullest row that fits."""
    tree, rows = CapacityTree(length), []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        row, capacity = tree.take_tightest(sizes[item]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        tree.add(row, capacity - sizes[item])
    return rows


def _iter_segments(
    documents: Iterable[pa.RecordBatch], config: PackingConfig
) -> Iterator[Segment]:
    end_token = np.array([config.end_id], np.int32)
    for batch in documents:
        flat_ids, offsets = batches.flatten_lists(batch["token_ids"])
        if flat_ids.null_count:
            offsets = batches.lengths_to_offsets(flat_ids.is_valid().to_numpy(False))[
                offsets
            ]
        tokens = flat_ids.drop_null().to_numpy()
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            ids = np.concatenate([tokens[start:stop], end_token])
            for offset in range(0, len(ids), config.length):
                yield Segment(doc_id, offset, ids[offset : offset + config.length])


def _pack_shard(segments: list[Segment], config: PackingConfig) -> Shard:
    rows = best_fit_decreasing(
        [len(segment.ids) for segment in segments], config.length
    )
    positions = np.arange(config.length, dtype=np.min_scalar_type(config.length))
    input_ids = np.full((len(rows), config.length), config.end_id, np.int32)
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    packed_segments, segment_ends = [], []
    for row, items in enumerate(rows):
        end = 0
        for segment in (segments[item] for item in items):
            start, end = end, end + len(segment.ids)
            input_ids[row, start:end] = segment.ids
            position_ids[row, start:end] = positions[: end - start]
            packed_segments.append(segment)
            segment_ends.append(end)
    fits_uint16 = input_ids.min() >= 0 and input_ids.max() < 1 << 16
    return Shard(
        input_ids.astype(np.uint16) if fits_uint16 else input_ids,
        position_ids,
        batches.lengths_to_offsets([len(items) for items in rows]),
        np.array(segment_ends, np.int32),
        np.array([segment.doc_id or 0 for segment in packed_segments], np.int64),
        np.array([segment.doc_id is None for segment in packed_segments]),
        np.array([segment.offset for segment in packed_segments], np.int64),
    )


def _chunk_segments(
    segments: Iterable[Segment], max_tokens: int
) -> Iterator[list[Segment]]:
    chunk, num_tokens = [], 0
    for segment in segments:
        if num_tokens + len(segment.ids) > max_tokens:
            yield chunk
            chunk, num_tokens = [], 0
        chunk.append(segment)
        num_tokens += len(segment.ids)
    if chunk:
        yield chunk


def _iter_named_shards(
    documents: Iterable[pa.RecordBatch], config: PackingConfig
) -> Iterator[tuple[str, Shard]]:
    """Yield (name, shard) pairs. Names include a content hash, so task attempts cannot conflict."""
    partition_id = TaskContext.get().partitionId()
    for index, chunk in enumerate(
        _chunk_segments(_iter_segments(documents, config), config.shard_tokens)
    ):
        shard = _pack_shard(chunk, config)
        digest = hashlib.blake2b(digest_size=8)
        for array in shard:
            digest.update(array)
        yield f"{partition_id:06d}-{index:04d}-{digest.hexdigest()}", shard


def _shard_to_batches(name: str, shard: Shard) -> Iterator[pa.RecordBatch]:
    num_rows, length = shard.input_ids.shape
    row_offsets = shard.row_segments
    cu_seqlens = np.insert(shard.segment_ends, row_offsets[:-1], 0)
    segment_columns = [
        batches.to_list_array(row_offsets + np.arange(num_rows + 1), cu_seqlens),
        batches.to_list_array(
            row_offsets, pa.array(shard.doc_ids, mask=shard.doc_id_is_null)
        ),
        batches.to_list_array(row_offsets, shard.doc_offsets),
    ]
    batch_size = max(1, batches.SLICE_BYTES // (2 * length))
    for start in range(0, num_rows, batch_size):
        rows = np.arange(start, min(start + batch_size, num_rows), dtype=np.int32)
        token_offsets = np.arange(len(rows) + 1) * length
        columns = [
            pa.repeat(name, len(rows)),
            rows,
            shard.segment_ends[row_offsets[rows + 1] - 1],
        ]
        for matrix in (shard.input_ids, shard.position_ids):
            columns.append(
                batches.to_list_array(
                    token_offsets, matrix[rows].astype(np.int32).ravel()
                )
            )
        columns += [column.take(rows) for column in segment_columns]
        yield pa.record_batch(columns, names=SEQUENCE_SCHEMA.split()[::2])


def _tokenize_batches(
    texts: Iterable[pa.RecordBatch], tokenizer: ByteBpe
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(texts, "text", _TEXT_SLICE_BYTES):
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": tokenizer.encode(batch["text"]),
        }
        yield pa.record_batch(columns)


def _map_shards(
    documents: DataFrame,
    config: PackingConfig,
    tokenizer: ByteBpe | None,
    shard_fn: Callable[[str, Shard], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Pack documents into shards and return the rows produced by `shard_fn(name, shard)`."""
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    ids = F.col("token_ids").cast("array<int>")
    text = batches.text_or_empty().alias("text")
    source = documents.select(
        F.col("doc_id").cast("bigint"), text if tokenizer else ids
    )

    def pack_partition(
        input_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenized = (
            _tokenize_batches(input_batches, broadcast_tokenizer.value)
            if broadcast_tokenizer.value
            else input_batches
        )
        for name, shard in _iter_named_shards(tokenized, config):
            yield from shard_fn(name, shard)

    return batches.map_batches(source, pack_partition, schema)


def pack(
    documents: DataFrame, config: PackingConfig, tokenizer: ByteBpe | None = None
) -> DataFrame:
    """Pack documents with `doc_id` and `token_ids` columns, returning one row per sequence.

    If `tokenizer` is given, the input columns are `doc_id` and `text` instead. Tokenization then
    runs in the packing task, which avoids serializing the token ids through the JVM.

    Segment i of a sequence is `input_ids[cu_seqlens[i]:cu_seqlens[i + 1]]`. It starts at token
    `doc_offsets[i]` of document `doc_ids[i]`, and its `position_ids` restart at 0. Positions from
    `n_tokens` onward are padding. A null or empty document yields only the end token. Null tokens
    are skipped, a null `doc_id` stays null, and duplicate rows are each packed.
    Segments of equal length are placed in input order.
    """
    return _map_shards(documents, config, tokenizer, _shard_to_batches, SEQUENCE_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI (unescaped, `s3a` for S3)."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_atomically(uri: str, content: io.BytesIO) -> None:
    fs, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content.getbuffer())
    fs.move(temp_path, path)


def _load_numpy(uri: str):
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path) as stream:
        return np.load(io.BytesIO(stream.read()))


def write_packed(
    documents: DataFrame,
    config: PackingConfig,
    folder: str,
    tokenizer: ByteBpe | None = None,
) -> DataFrame:
    """Pack documents like `pack`, write NumPy files to a new shared folder and return the manifest.

    `<shard>.ids.npy` holds the token id matrix and can be memory-mapped. `<shard>.layout.npz` holds
    the other `Shard` arrays. Files are written atomically. Spark commits the `manifest` table last,
    and only the shards it lists are read, so a lost executor cannot corrupt the output.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)

    def write_shard(name: str, shard: Shard) -> Iterator[pa.RecordBatch]:
        arrays = shard._asdict()
        ids_buffer = io.BytesIO()
        layout_buffer = io.BytesIO()
        np.save(ids_buffer, arrays.pop("input_ids"))
        np.savez_compressed(layout_buffer, **arrays)
        _write_atomically(f"{folder}/{name}.ids.npy", ids_buffer)
        _write_atomically(f"{folder}/{name}.layout.npz", layout_buffer)
        tokens_per_row = shard.segment_ends[shard.row_segments[1:] - 1]
        entry = (
            name,
            len(tokens_per_row),
            len(shard.segment_ends),
            int(tokens_per_row.sum()),
        )
        yield pa.record_batch(
            [[value] for value in entry], names=MANIFEST_SCHEMA.split()[::2]
        )

    _map_shards(
        documents, config, tokenizer, write_shard, MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_packed(
    spark: SparkSession, folder: str, shards_per_task: int = 4
) -> DataFrame:
    """Read the sequences written by `write_packed`, with the same schema as `pack` returns."""
    folder = files.qualify_path(spark, folder)
    shard_names = spark.read.parquet(f"{folder}/manifest").select("shard")

    def read_shards(entries: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in entries for name in batch["shard"].to_pylist()):
            shard = Shard(
                _load_numpy(f"{folder}/{name}.ids.npy"),
                **_load_numpy(f"{folder}/{name}.layout.npz"),
            )
            yield from _shard_to_batches(name, shard)

    num_partitions = shard_names.count() // shards_per_task + 1
    return batches.map_batches(
        shard_names.repartition(num_partitions), read_shards, SEQUENCE_SCHEMA
    )
