"""Helpers for running NumPy and Arrow code over a DataFrame in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.sources import files
from staylens.sources.scratch import create_scratch_folder

SLICE_BYTES = 1 << 20
# Fixed per-row overhead, so that empty rows also count toward the slice size.
_ROW_OVERHEAD = 8
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package = WeakSet()


def text_or_empty(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def prepare_executors(spark: SparkSession) -> None:
    """Make this package importable on the executors and limit the Arrow batch size.

    Spark's default of 10,000 rows per batch is too large when each row is a full document. A byte
    limit already configured on the session is not overridden.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)
    if spark.sparkContext not in _contexts_with_package:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_module_sources(
                resources.files("staylens"), "staylens"
            ):
                archive.writestr(name, source)
        scratch_dir = create_scratch_folder(spark, "code")
        path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows in each segment. Empty segments sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its elements and row offsets, treating null lists as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a non-null string or binary column into its bytes and row offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and row offsets (the inverse of `flatten_bytes`)."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode_words(
    words: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Encode word lists as a dictionary, the indices of non-empty words, and row offsets."""
    flat_words, offsets = flatten_lists(words)
    encoded = flat_words.dictionary_encode()
    non_empty = pc.binary_length(flat_words).to_numpy() > 0
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        lengths_to_offsets(non_empty)[offsets],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole rows into slices of about `target_size` bytes or list elements of `column`."""
    pending, pending_size = [], 0
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_func(values).fill_null(0).to_numpy() + _ROW_OVERHEAD
        )
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                np.searchsorted(offsets, offsets[start] + target_size - pending_size),
            )
            pending.append(batch.slice(start, stop - start))
            pending_size = pending_size + offsets[stop] - offsets[start]
            start = stop
            if pending_size >= target_size:
                yield pa.concat_batches(pending)
                pending, pending_size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def map_batches(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Apply `func` with `mapInArrow` after making this package importable on the executors."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def derive_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Return the `keep` columns followed by the columns `func` derives row-wise from `source`.

    A derived column replaces any `keep` column with the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    passthrough_fields = [
        df.schema[name] for name in keep if name.lower() not in derived_schema.names
    ]
    output_schema = StructType([*passthrough_fields, *derived_schema])
    output_names = output_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "source", slice_size):
            yield pa.record_batch(
                [*batch.columns[1:], *func(batch["source"])], names=output_names
            )

    quoted_names = [
        "`" + field.name.replace("`", "``") + "`" for field in passthrough_fields
    ]
    passthrough_cols = [
        F.col(name).alias(f"kept_{i}") for i, name in enumerate(quoted_names)
    ]
    return map_batches(
        df.select(source.alias("source"), *passthrough_cols),
        process_batches,
        output_schema,
    )


class WordCache:
    """Memoize a vectorized function from words to results, both binary Arrow arrays.

    The data stays in Arrow, so a cache hit costs one hash lookup. When the cache exceeds `budget`
    bytes, the entries with the fewest accesses per byte are evicted until half the budget is free.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], budget: int = 8 << 20):
        self._compute = compute
        self._budget = budget
        self._words = self._answers = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self)
        # Dictionary indices follow first occurrence, so cached words keep their indices.
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.binary())]
        ).dictionary_encode()
        indices = encoded.indices[num_cached:]
        results = pa.concat_arrays(
            [self._answers, self._compute(encoded.dictionary[num_cached:])]
        )
        access_counts = np.bincount(indices.to_numpy(), minlength=len(results))
        access_counts[:num_cached] += self._uses
        self._remember(encoded.dictionary, results, access_counts)
        return results.take(indices)

    def _remember(
        self, words: pa.Array, results: pa.Array, access_counts: np.ndarray
    ) -> None:
        sizes = _ROW_OVERHEAD + sum(
            pc.binary_length(array).to_numpy() for array in (words, results)
        )
        if sizes.sum() > self._budget:
            order = np.argsort(-access_counts / sizes)
            retained = order[np.cumsum(sizes[order]) <= self._budget // 2]
            words, results, access_counts = (
                words.take(retained),
                results.take(retained),
                access_counts[retained],
            )
        self._words, self._answers, self._uses = words, results, access_counts
