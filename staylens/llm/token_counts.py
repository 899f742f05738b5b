"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is stored as a trie with failure links (Song et al., "Fast WordPiece Tokenization",
2021). Unlike the paper, each node stores only the number of failure pops, not the tokens.
"""

from collections import deque
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path
from struct import Struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from staylens.llm import batches
from staylens.llm.vocabularies import read_pieces

CONTINUATION_PREFIX = "##"
# Treat each punctuation mark or symbol as a separate word.
_WORD_PATTERN = regex.compile(r"[\p{P}\p{S}]|[^\p{P}\p{S}]+")
_WORD_ROOT, _CONTINUATION_ROOT, _DEAD = 0, 1, -1
_COUNTS_STRUCT = Struct("=3q")


class LongestMatchAutomaton:
    """Token counter for longest-match-first tokenization that reads each character once."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_ROOT, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_CONTINUATION_ROOT, piece) for piece in continuation_pieces
        }
        self._failure = [_DEAD] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _CONTINUATION_ROOT, 1
                else:
                    self._failure[node], num_popped = self._step(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + num_popped

    @classmethod
    def from_word_pieces(cls, pieces: Sequence[str]) -> "LongestMatchAutomaton":
        """Build an automaton from a WordPiece vocabulary, where `##` marks continuation pieces."""
        initial_pieces = [
            piece for piece in pieces if not piece.startswith(CONTINUATION_PREFIX)
        ]
        continuations = [
            piece for piece in pieces if piece.startswith(CONTINUATION_PREFIX)
        ]
        return cls(
            initial_pieces,
            [piece.removeprefix(CONTINUATION_PREFIX) for piece in continuations],
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "LongestMatchAutomaton":
        """Build an automaton from a SentencePiece model.

        Pieces with a leading space start a word; the rest are continuation pieces. As in WordPiece
        vocabularies, a single character is valid in either position.
        """
        pieces = [
            p.spelling.decode() for p in read_pieces(path) if not p.is_fallback_byte
        ]
        initial_pieces = [
            piece.removeprefix(" ")
            for piece in pieces
            if piece[0] == " " or len(piece) == 1
        ]
        return cls(initial_pieces, [piece for piece in pieces if piece[0] != " "])

    def __getstate__(self) -> dict:
        return {name: vars(self)[name] for name in ("_children", "_failure", "_popped")}

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _step(self, node: int, character: str) -> tuple[int, int]:
        """Consume one character and return the next node and the number of pieces popped."""
        num_popped = 0
        while node != _DEAD:
            if child := self._children[node].get(character):
                return child, num_popped
            num_popped += self._popped[node]
            node = self._failure[node]
        return _DEAD, num_popped

    def count(self, word: str) -> int | None:
        """Return the number of pieces in `word`, or None if greedy matching fails."""
        node, num_pieces = _WORD_ROOT, 0
        for character in word:
            node, num_popped = self._step(node, character)
            num_pieces += num_popped
        while node > _CONTINUATION_ROOT:
            num_pieces += self._popped[node]
            node = self._failure[node]
        return None if node == _DEAD else num_pieces

    def _count_run(self, run: str) -> bytes:
        counts = [self.count(word) for word in _WORD_PATTERN.findall(run)]
        num_unknown = counts.count(None)
        return _COUNTS_STRUCT.pack(
            len(counts), sum(filter(None, counts)) + num_unknown, num_unknown
        )

    def _count_runs(self, runs: pa.Array) -> pa.Array:
        counts = [self._count_run(run.decode()) for run in runs.to_numpy(False)]
        return pa.array(counts, pa.binary())

    @cached_property
    def _run_counts(self) -> batches.WordCache:
        return batches.WordCache(self._count_runs)

    def count_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the word, token and unknown-word counts for each text."""
        runs, indices, offsets = batches.dictionary_encode_words(
            pc.utf8_split_whitespace(texts)
        )
        counts = (
            batches.flatten_bytes(self._run_counts(runs))[0]
            .view(np.int64)
            .reshape(-1, 3)
        )
        return [batches.segment_sums(column[indices], offsets) for column in counts.T]


def count_tokens(
    documents: DataFrame,
    automaton: LongestMatchAutomaton,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_columns` plus `n_words`, `n_tokens` and `n_unknown` for each row's `text`.

    Words are split on whitespace, punctuation and symbols, and case is preserved. A word that
    cannot be tokenized counts as one unknown token. There is no limit on word or text length. Null
    or empty text yields zero counts, and duplicate rows are preserved. No shuffle is required.
    """
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(automaton)
    return batches.derive_columns(
        documents,
        batches.text_or_empty(),
        lambda texts: broadcast_automaton.value.count_texts(texts),
        "n_words bigint, n_tokens bigint, n_unknown bigint",
        keep_columns,
        4 * batches.SLICE_BYTES,
    )
