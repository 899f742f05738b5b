"""Weighted MinHash signatures, and the exact weighted Jaccard similarity that they estimate."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staylens.llm import batches
from staylens.llm.code_points import mix64
from staylens.llm.shingle_weights import Vector

SKETCH_SCHEMA = """node bigint, shingles array<bigint>, weights array<double>, total double,
    centrality double, bands array<bigint>"""

_FEATURE_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


def _hash_to_uniforms(hashes: np.ndarray, count: int) -> list[np.ndarray]:
    """Derive up to three independent uniform values in (0, 1) from each 64-bit hash."""
    bit_fields = (
        ((hashes >> 21 * i) & 0x1FFFFF).astype(np.int32) for i in range(count)
    )
    return [(field.astype(np.float32) + 0.5) / 2**21 for field in bit_fields]


def consistent_weighted_samples(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw `num_samples` hashed samples using improved consistent weighted sampling (Ioffe, 2010).

    Two vectors collide on a sample with probability equal to their weighted Jaccard similarity.
    Random draws are hashes of the feature and sample index, so they are identical across tasks.
    """
    sample_indices = np.arange(num_samples)
    seeds = mix64(~mix64(sample_indices.astype(np.uint64) + 1))
    min_rank = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        hashes = mix64(features[batch, None] ^ seeds)
        (r1, r2, beta), (c1, c2) = _hash_to_uniforms(hashes, 3), _hash_to_uniforms(
            mix64(hashes), 2
        )
        step = -np.log(r1 * r2)
        level = np.floor(np.log(weights[batch, None], dtype=np.float32) / step + beta)
        rank = np.log(-np.log(c1 * c2)) - step * (level - beta + 1)
        min_index = rank.argmin(axis=0), sample_indices
        batch_signature = mix64(
            hashes[min_index] + level[min_index].astype(np.int64).view(np.uint64)
        )
        signature = np.where(rank[min_index] < min_rank, batch_signature, signature)
        min_rank = np.minimum(rank[min_index], min_rank)
    return signature


@dataclass(frozen=True)
class WeightedMinHash:
    """Near-duplicate detection using weighted MinHash and locality-sensitive hashing (LSH).

    Texts are near-duplicates if the similarity of their `width`-word shingles is at least
    `threshold`. Candidate pairs match on all `rows` samples in at least one of `bands` bands. With
    the defaults, the false negative rate is about 1 in 14,000 at the threshold and much lower for
    more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 24
    rows: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.width, self.bands, self.rows) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and the other settings be positive"
            )

    def _band_keys(self, vector: Vector) -> np.ndarray:
        # Collapse shingles unique to this text into one feature; similarities are unaffected.
        unique_feature = mix64(np.array([vector.node]).view(np.uint64))
        unique_weight = max(vector.total - vector.weights.sum(), _ROUNDING_TOLERANCE)
        features = np.append(vector.shingles, unique_feature)
        weights = np.append(vector.weights, unique_weight)
        samples = consistent_weighted_samples(features, weights, self.bands * self.rows)
        return samples.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)

    def sketch(self, vectors: Iterable[Vector]) -> pa.Table:
        """Build `SKETCH_SCHEMA` rows for vectors with enough shared weight to be near-duplicates."""
        min_shared_ratio = self.threshold - _ROUNDING_TOLERANCE
        eligible = [
            v
            for v in vectors
            if v.total and v.weights.sum() >= min_shared_ratio * v.total
        ]
        columns = {
            "node": pa.array([v.node for v in eligible], pa.int64()),
            "shingles": pa.array(
                [v.shingles.view(np.int64) for v in eligible], pa.list_(pa.int64())
            ),
            "weights": pa.array([v.weights for v in eligible], pa.list_(pa.float64())),
            "total": pa.array([v.total for v in eligible], pa.float64()),
            "centrality": pa.array(
                [v.weights.sum() / v.total for v in eligible], pa.float64()
            ),
            "bands": pa.array(
                [self._band_keys(v) for v in eligible], pa.list_(pa.int64())
            ),
        }
        return pa.table(columns)

    def links(self, tile: pa.Table) -> pa.Table:
        """Return edges (`a`, `b`) between the labels of a tile's probes and their similar targets.

        Skips pairs that are already connected, cannot reach the threshold given their weights, or
        also collide in an earlier band and are therefore compared in that band's tile.
        """
        columns = {name: tile[name].combine_chunks() for name in tile.column_names}
        labels = columns["label"].to_numpy().copy()
        totals = columns["total"].to_numpy()
        is_probe = columns["is_probe"].to_numpy(False)
        max_overlap = totals * columns["centrality"].to_numpy()
        bands = columns["bands"].flatten().to_numpy().reshape(len(tile), self.bands)
        earlier_bands = bands[:, : (bands[0] == columns["bucket"][0].as_py()).argmax()]
        shingles, offsets = batches.flatten_lists(columns["shingles"])
        encoded = shingles.dictionary_encode()
        weights = columns["weights"]
        shingle_ids = batches.to_list_array(offsets, encoded.indices)
        probe_weights = np.zeros(len(encoded.dictionary))
        edges = []
        for probe in np.flatnonzero(is_probe):
            min_overlap = (
                (totals + totals[probe])
                * (self.threshold - _ROUNDING_TOLERANCE)
                / (1 + self.threshold)
            )
            can_match = np.minimum(max_overlap, max_overlap[probe]) >= min_overlap
            targets = np.flatnonzero(can_match & ~is_probe & (labels != labels[probe]))
            targets = targets[
                (earlier_bands[targets] != earlier_bands[probe]).all(axis=1)
            ]
            if not len(targets):
                continue
            probe_shingles = shingle_ids[probe].values.to_numpy()
            target_shingles, target_offsets = batches.flatten_lists(
                shingle_ids.take(targets)
            )
            probe_weights[probe_shingles] = weights[probe].values
            min_weights = np.minimum(
                probe_weights[target_shingles.to_numpy()],
                weights.take(targets).flatten(),
            )
            probe_weights[probe_shingles] = 0
            matched_labels = np.unique(
                labels[
                    targets[
                        batches.segment_sums(min_weights, target_offsets)
                        >= min_overlap[targets]
                    ]
                ]
            )
            edges += [(labels[probe], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[probe]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )
