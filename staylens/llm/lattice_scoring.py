"""Score documents by their probability under a subword unigram model.

A document is a sequence of pieces followed by an end-of-sequence (EOS) token, and its probability
is the sum over all segmentations. No piece spans two words, so the sum factorises over words, and
the lattice of each distinct word in the corpus is evaluated only once. The most frequent words,
which would be hot keys in a join, are broadcast in a size-limited lookup table. Only occurrences
of the remaining words are shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.rates import zero_if_null
from staylens.llm import batches
from staylens.llm.lattice import Lattice, PieceTrie
from staylens.llm.vocabularies import Piece
from staylens.sources.scratch import materialize

FREQUENT_WORD_BYTES = 24 << 20
_TEXT_SLICE_BYTES = 4 << 20
_LATTICE_SLICE_BYTES = 1 << 18
_END_SHARE = 1e-3
_RANK_OFFSET = 10
# Terms that each word occurrence contributes to its document's totals.
_SCORE_TERMS = ("known", "log_count", "log_marginal")


@dataclass(frozen=True)
class UnigramModel:
    """Pieces and their natural log-probabilities. The last entry of `logs` is for the EOS token."""

    trie: PieceTrie
    logs: np.ndarray

    @classmethod
    def from_pieces(cls, pieces: Sequence[Piece]) -> "UnigramModel":
        """Build a model from the scores of an existing vocabulary.

        A unigram vocabulary stores log-probabilities. A BPE vocabulary stores negated integer merge
        ranks, which are converted to probabilities using Zipf's law. Bytes missing from the
        vocabulary are added with the minimum probability, so any text can be encoded.
        """
        piece_scores = {
            piece.spelling: piece.score
            for piece in pieces
            if not piece.is_fallback_byte
        }
        scores = np.array(list(piece_scores.values()))
        are_ranks = (scores == scores.round()).all()
        weights = 1 / (_RANK_OFFSET + np.abs(scores)) if are_ranks else np.exp(scores)
        missing_bytes = [
            bytes([byte]) for byte in range(256) if bytes([byte]) not in piece_scores
        ]
        weights = np.append(weights, np.full(len(missing_bytes), weights.min()))
        probs = np.append(weights / weights.sum() * (1 - _END_SHARE), _END_SHARE)
        return cls(PieceTrie([*piece_scores, *missing_bytes]), np.log(probs))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, offsets = batches.flatten_lists(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), batches.lengths_to_offsets(non_empty)[offsets]


def _count_words(rows: DataFrame) -> DataFrame:
    """Count each distinct `word` in all texts (`uses`) and in the training texts (`count`)."""

    def count_partition(texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(texts, "text", _TEXT_SLICE_BYTES):
            words, offsets = _words(batch["text"])
            encoded = words.dictionary_encode()
            word_ids, vocab_size = encoded.indices.to_numpy(), len(encoded.dictionary)
            is_training = ~np.repeat(
                batch["held_out"].to_numpy(False), np.diff(offsets)
            )
            counts = [
                np.bincount(ids, minlength=vocab_size)
                for ids in (word_ids, word_ids[is_training])
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], names=["word", "uses", "count"]
            )

    schema = "word string, uses bigint, count bigint"
    partial_counts = batches.map_batches(
        rows.select("text", "held_out"), count_partition, schema
    )
    return partial_counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _expected_piece_counts(model: UnigramModel, word_counts: DataFrame) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(word_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_model.value.logs))
        for batch in batches.slice_batches(word_batches, "word", _LATTICE_SLICE_BYTES):
            lattice = Lattice(batch["word"], broadcast_model.value.trie)
            counts += lattice.expected_uses(
                broadcast_model.value.logs, batch["count"].to_numpy()
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], names=["piece", "uses"]
        )

    train_words = word_counts.filter(F.col("count") > 0).select("word", "count")
    partial_counts = batches.map_batches(
        train_words, run_e_step, "piece bigint, uses double"
    )
    total_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        total_counts["piece"].to_numpy(),
        total_counts["uses"].to_numpy(),
        len(model.logs),
    )


def _reestimate_weights(
    prior: UnigramModel, word_counts: DataFrame, eos_count: int, num_iterations: int
) -> UnigramModel:
    """Refit piece weights by expectation-maximisation. The prior is worth one pseudocount per piece."""
    model = prior
    for _ in range(num_iterations):
        counts = _expected_piece_counts(model, word_counts) + len(prior.logs) * np.exp(
            prior.logs
        )
        counts[-1] += eos_count
        model = replace(prior, logs=np.log(counts / counts.sum()))
    return model


def _compute_word_terms(word_counts: DataFrame, model: UnigramModel) -> DataFrame:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def score_words(words: pa.Array) -> list[np.ndarray]:
        return [
            Lattice(words, broadcast_model.value.trie).log_marginals(
                broadcast_model.value.logs
            )
            / math.log(10)
        ]

    scored_words = batches.derive_columns(
        word_counts,
        F.col("word"),
        score_words,
        "log_marginal double",
        word_counts.columns,
        _LATTICE_SLICE_BYTES,
    )
    count = F.col("count")
    terms = {"known": (count > 0).cast("double"), "log_count": F.log10(count + 0.5)}
    return scored_words.withColumns(terms).drop("count")


def _collect_frequent_words(word_terms: DataFrame) -> pa.Table:
    """Collect the most frequent words, using a histogram to stay within `FREQUENT_WORD_BYTES`."""
    frequency_bin = F.floor(4 * F.log2("uses"))
    bin_bytes = F.sum(F.octet_length("word") + 4 + 8 * len(_SCORE_TERMS))
    histogram = sorted(
        word_terms.groupBy(frequency_bin).agg(bin_bytes).collect(), reverse=True
    )
    cumulative_bytes = np.cumsum([bin_bytes for _, bin_bytes in histogram])
    selected_bins = [
        row[0]
        for row, total in zip(histogram, cumulative_bytes)
        if total <= FREQUENT_WORD_BYTES
    ]
    return (
        word_terms.filter(frequency_bin.isin(selected_bins))
        .select("word", *_SCORE_TERMS)
        .toArrow()
        .combine_chunks()
    )


def _sum_terms_per_document(rows: DataFrame, word_terms: DataFrame) -> DataFrame:
    """Return `doc_id`, `held_out`, `n_words` and each of `_SCORE_TERMS` summed over the row's words."""
    broadcast_terms = rows.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(word_terms)
    )

    def sum_frequent_terms(texts: pa.Array) -> list:
        words, offsets = _words(texts)
        indices = pc.index_in(words, broadcast_terms.value["word"])
        term_values = [
            broadcast_terms.value[term].take(indices).fill_null(0).to_numpy()
            for term in _SCORE_TERMS
        ]
        is_rare = indices.is_null().to_numpy(False)
        rare_words = batches.to_list_array(
            batches.lengths_to_offsets(is_rare)[offsets], words.filter(is_rare)
        )
        return [
            np.diff(offsets),
            rare_words,
            *[batches.segment_sums(v, offsets) for v in term_values],
        ]

    schema = "n_words bigint, rare array<string>, " + ", ".join(
        f"{t} double" for t in _SCORE_TERMS
    )
    keep_cols = ["doc_id", "held_out"]
    partial_sums = batches.derive_columns(
        rows, F.col("text"), sum_frequent_terms, schema, keep_cols, _TEXT_SLICE_BYTES
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    rare_terms = partial_sums.select("row", F.explode("rare").alias("word")).join(
        word_terms, "word"
    )
    rare_sums = rare_terms.groupBy("row").agg(
        *[F.sum(term).alias(f"rare_{term}") for term in _SCORE_TERMS]
    )
    total_cols = [
        (F.col(term) + zero_if_null(f"rare_{term}")).alias(term)
        for term in _SCORE_TERMS
    ]
    return partial_sums.join(rare_sums, "row", "left").select(
        *keep_cols, "n_words", *total_cols
    )


def score_documents(
    documents: DataFrame, model: UnigramModel, held_out: Column, num_iterations: int = 1
) -> DataFrame:
    """Return each row's `score`, the log10 probability of its full `text`, and a word-level baseline.

    Texts are lowercased (ASCII only) and split on ASCII whitespace. Their tokens are the words plus
    one EOS token. Rows that are not `held_out` are used to refit the piece weights in
    `num_iterations` steps of expectation-maximisation; with 0, the vocabulary's scores are used
    unchanged. The same rows define the baseline: `base_score` sums
    log10((c + 0.5) / (N + 0.5 (V + 1))), where c is the token's training count, N is `train_tokens`
    and V is the number of distinct training tokens. `n_known` is how many of the `n_tokens` have
    c > 0. A null or empty text consists of just the EOS token, and a null `held_out` is treated as
    training data. Duplicate rows and rows that share an ID are counted and scored separately.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    rows = documents.select(
        "doc_id", is_held_out, batches.text_or_empty().alias("text")
    )
    word_counts = materialize(_count_words(rows))
    eos_count = rows.filter(~F.col("held_out")).count()
    num_train_words, vocab_size = word_counts.agg(
        zero_if_null(F.sum("count")), F.count_if(F.col("count") > 0)
    ).first()
    num_train_tokens = num_train_words + eos_count
    eos_known = int(eos_count > 0)
    log_denominator = math.log10(num_train_tokens + 0.5 * (vocab_size + eos_known + 1))
    model = _reestimate_weights(model, word_counts, eos_count, num_iterations)
    n_tokens = F.col("n_words") + 1
    return _sum_terms_per_document(
        rows, materialize(_compute_word_terms(word_counts, model))
    ).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("bigint") + eos_known).alias("n_known"),
        F.lit(num_train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_count")
            + math.log10(eos_count + 0.5)
            - n_tokens * log_denominator
        ).alias("base_score"),
        (F.col("log_marginal") + float(model.logs[-1]) / math.log(10)).alias("score"),
    )
