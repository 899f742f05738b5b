"""Lattices that sum over all subword segmentations of a batch of words, in log space."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from staylens.llm import batches


class PieceTrie:
    """A byte trie of vocabulary pieces, stored in sorted arrays for vectorised traversal."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = np.array(sorted(transitions), np.int64)
        self._targets = np.array([transitions[key] for key in self._steps], np.int64)
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and ID of each piece in `data` with `end <= limits[start]`."""
        matches_by_depth = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            keys = nodes * 256 + data[starts + depth]
            indices = np.searchsorted(self._steps[:-1], keys)
            has_transition = self._steps[indices] == keys
            starts = starts[has_transition]
            nodes = self._targets[indices[has_transition]]
            depth = depth + 1
            piece_ids = self._piece_at[nodes]
            is_terminal = piece_ids >= 0
            matches_by_depth.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + depth,
                    piece_ids[is_terminal],
                )
            )
            can_extend = starts + depth < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(map(np.concatenate, zip(*matches_by_depth)))


class Lattice:
    """A segmentation graph for each word in a non-empty batch, including its leading space.

    Nodes are byte positions and edges are pieces. Edges with the same offset in their word and the
    same length never share a node, so each such group is one vectorised dynamic programming step.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = batches.flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        word_ids = batches.offsets_to_segment_ids(offsets)
        starts, ends, piece_ids = trie.matches(data, offsets[1:][word_ids])
        relative_starts = starts - offsets[word_ids[starts]]
        order = relative_starts.astype(
            np.min_scalar_type(relative_starts.max())
        ).argsort(kind="stable")
        starts = starts[order]
        ends = ends[order]
        relative_starts = relative_starts[order]
        group_boundaries = (
            np.flatnonzero(np.diff(relative_starts) | np.diff(ends - starts)) + 1
        )
        self._cuts = np.concatenate([[0], group_boundaries, [len(starts)]])
        self._pieces = piece_ids[order]
        self._words = word_ids[starts]
        # A word of n bytes has n + 1 nodes.
        self._tails, self._heads = starts + self._words, ends + self._words
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def _sweep(self, log_weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return each node's log total path weight from the word start (to its end if `backward`)."""
        sources, targets = (
            (self._heads, self._tails) if backward else (self._tails, self._heads)
        )
        log_sums = np.full(self._last[-1] + 1, -np.inf)
        log_sums[self._last if backward else self._first] = 0
        for bounds in pairwise(self._cuts[::-1] if backward else self._cuts):
            group = slice(min(bounds), max(bounds))
            group_targets = targets[group]
            log_sums[group_targets] = np.logaddexp(
                log_sums[group_targets], log_sums[sources[group]] + log_weights[group]
            )
        return log_sums

    def log_marginals(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all segmentations."""
        return self._sweep(piece_log_probs[self._pieces])[self._last]

    def expected_uses(
        self, piece_log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by `word_counts`."""
        log_weights = piece_log_probs[self._pieces]
        forward = self._sweep(log_weights)
        backward = self._sweep(log_weights, backward=True)
        log_joint = forward[self._tails] + log_weights + backward[self._heads]
        posteriors = np.exp(log_joint - forward[self._last][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(piece_log_probs)
        )
