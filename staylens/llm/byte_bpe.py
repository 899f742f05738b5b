"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

Both are narrow transformations with no shuffle. The `tokenizers` library handles pre-tokenization
and merging. Most words recur, so each worker caches them and only tokenizes cache misses.
"""

import os
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from staylens.llm import batches
from staylens.llm.vocabularies import read_ranks

# UTF-8 lead bytes that cover all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE_BYTE = 0x20
_WORDS_PER_CALL = 256


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to the printable character that represents it in a byte-level vocabulary."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE_BYTE
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    remapped = {byte: chr(256 + i) for i, byte in enumerate(non_printable)}
    return {byte: chr(byte) for byte in printable} | remapped


def _is_visible_lead_byte(lead_bytes: np.ndarray) -> np.ndarray:
    return (lead_bytes > _SPACE_BYTE) & ~np.isin(lead_bytes, _UNICODE_SPACE_LEAD_BYTES)


def _find_split_points(data: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets that no match or lookahead of the pre-tokenizer regex crosses.

    Splits fall before a space followed by a visible character, and before a newline preceded by a
    visible ASCII character. The resulting segments can be encoded independently.
    """
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == _SPACE_BYTE)
    is_split[spaces[_is_visible_lead_byte(data[spaces + 1])]] = True
    newlines = np.flatnonzero(data[1:] == ord("\n")) + 1
    prev_bytes = data[newlines - 1]
    is_split[newlines[(prev_bytes > _SPACE_BYTE) & (prev_bytes < 0x80)]] = True
    # The byte after a row's last byte belongs to another row, so it must not trigger a split.
    is_split[row_offsets[row_offsets > 0] - 1] = False
    is_split[row_offsets] = True
    return np.flatnonzero(is_split)


class ByteBpe:
    """A byte-level BPE tokenizer built from a mapping of token bytes to ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        byte_encoder = bytes_to_unicode()
        vocab = {
            token.decode("latin-1").translate(byte_encoder): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:i], token[i:])
            for token in sorted(vocab, key=vocab.get)
            for i in range(1, len(token))
            if token[:i] in vocab and token[i:] in vocab
        ]
        tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._definition = tokenizer.to_str()
        self.size = max(ranks.values()) + 1

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "ByteBpe":
        """Load the vocabulary from a `.tiktoken` file."""
        return cls(read_ranks(path))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "size": self.size}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        byte_decoder = {ord(char): byte for byte, char in bytes_to_unicode().items()}
        token_bytes = [b""] * (self.size + 1)
        for token, token_id in self._tokenizer.get_vocab().items():
            token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        return pa.array(token_bytes, pa.binary())

    @cached_property
    def _word_ids(self) -> batches.WordCache:
        return batches.WordCache(self._encode_words)

    def _byte_edges(self, ids: np.ndarray | pa.Array) -> np.ndarray:
        return batches.lengths_to_offsets(
            pc.binary_length(self._token_bytes).take(ids).to_numpy()
        )

    def _encode_runs(self, chunks: list[str]) -> Iterable[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed int32 ids, batching words separated by a safe split point."""
        data, word_offsets = batches.flatten_bytes(words)
        buffer, starts = data.tobytes(), word_offsets[:-1]
        continues_chunk = (data[starts] == _SPACE_BYTE) & _is_visible_lead_byte(
            data.take(starts + 1, mode="clip")
        )
        continues_chunk &= np.diff(word_offsets) > 1
        continues_chunk[::_WORDS_PER_CALL] = False
        chunk_bounds = pairwise([*starts[~continues_chunk].tolist(), len(buffer)])
        chunks = [buffer[start:stop].decode() for start, stop in chunk_bounds]
        ids = np.fromiter(chain.from_iterable(self._encode_runs(chunks)), np.int32)
        id_offsets = np.searchsorted(self._byte_edges(ids), word_offsets)
        return batches.to_binary_array(ids.view(np.uint8), 4 * id_offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, row_offsets = batches.flatten_bytes(texts)
        split_points = _find_split_points(data, row_offsets)
        ids, word_offsets = batches.flatten_bytes(
            self._word_ids(batches.to_binary_array(data, split_points))
        )
        id_offsets = word_offsets[np.searchsorted(split_points, row_offsets)] // 4
        return batches.to_list_array(id_offsets, ids.view(np.int32))

    def character_spans(self, texts: pa.Array, ids: pa.ListArray) -> list[pa.ListArray]:
        """Return the start and end offsets of each token in its text, in code points."""
        data, row_offsets = batches.flatten_bytes(texts)
        flat_ids, id_offsets = batches.flatten_lists(ids)
        byte_offsets = self._byte_edges(flat_ids)
        char_offsets = batches.lengths_to_offsets((data & 0xC0) != 0x80).astype(
            np.int32
        )
        row_start = np.repeat(char_offsets[row_offsets[:-1]], np.diff(id_offsets))
        spans = char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]
        return [
            batches.to_list_array(id_offsets, bounds - row_start) for bounds in spans
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids, id_offsets = batches.flatten_lists(ids)
        indices = flat_ids.cast(pa.int64()).fill_null(-1).to_numpy()
        indices = np.where((indices >= 0) & (indices < self.size), indices, self.size)
        data, token_offsets = batches.flatten_bytes(self._token_bytes.take(indices))
        return batches.to_binary_array(data, token_offsets[id_offsets])


def encode(
    documents: DataFrame,
    tokenizer: ByteBpe,
    offsets: bool = True,
    round_trip: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full `text`, returning the `keep` columns and `token_ids`.

    With `offsets`, `token_starts` and `token_ends` give each token's span in code points. If a
    character is split across tokens, each of their spans includes it. With `round_trip`, the same
    task decodes the ids back into `decoded_bytes`. Null and empty texts produce no tokens, special
    token strings are encoded as plain text, and duplicate rows are preserved.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        spans = tokenizer_bc.value.character_spans(texts, ids) if offsets else []
        return [ids, *spans, *([tokenizer_bc.value.decode(ids)] if round_trip else [])]

    schema = "token_ids array<int>"
    schema += ", token_starts array<int>, token_ends array<int>" if offsets else ""
    schema += ", decoded_bytes binary" if round_trip else ""
    # Larger slices deduplicate more words, and id-only output needs little memory.
    slice_size = batches.SLICE_BYTES * (1 if offsets or round_trip else 3)
    return batches.derive_columns(
        documents, batches.text_or_empty(), encode_texts, schema, keep, slice_size
    )


def decode(
    tokens: DataFrame, tokenizer: ByteBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode `token_ids`, returning the `keep` columns, `decoded_bytes` and `decoded_text`.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    If the ids start or end mid-character, the text contains U+FFFD but the bytes remain exact.
    A null list is treated as empty. Null and unknown ids, such as padding, are skipped.
    """
    tokenizer_bc = tokens.sparkSession.sparkContext.broadcast(tokenizer)
    decoded_df = batches.derive_columns(
        tokens,
        F.col("token_ids"),
        lambda ids: [tokenizer_bc.value.decode(ids)],
        "decoded_bytes binary",
        keep,
    )
    return decoded_df.withColumn("decoded_text", batches.text_or_empty("decoded_bytes"))
