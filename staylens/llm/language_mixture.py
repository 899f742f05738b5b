"""Language identification for documents that may mix languages.

Each language is a distribution over hashed character n-grams, and each word in a document is drawn
from one language. Expectation-maximisation estimates the document's language proportions. Another
language is added only if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm import batches, code_points

UNDETERMINED_LANGUAGE = "und"
# Maximum model size (languages x buckets) to collect to the driver and broadcast to executors.
MAX_MODEL_CELLS = 1 << 24
PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<string>, proportions array<double>"
)

_NGRAM_ORDERS = 3
_SLICE_BYTES = 1 << 19
# Cap each word's likelihood ratio so that a single name or typo cannot add a language.
_MAX_WORD_ODDS = 1e4
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by language and n-gram bucket, and each language's log prior."""

    languages: list[str]
    ngram_logs: np.ndarray
    log_priors: np.ndarray


def _ngram_buckets(codes: np.ndarray, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield hash buckets for the unigram at, bigram ending at and trigram centred on each letter."""
    positions = np.flatnonzero(codes)
    hashes = np.zeros(len(positions), np.uint32)
    for shift in (0, -1, 1):
        hashes = (hashes + codes.take(positions + shift)) * np.uint32(0x9E3779B1)
        yield (hashes >> (32 - bucket_bits)).astype(np.intp)


def train(
    labelled: DataFrame, bucket_bits: int = 16, smoothing: float = 0.01
) -> LanguageModel:
    """Train a model from the n-gram counts of all rows with a non-null `text` and `lang`.

    `smoothing` is the fraction of each language's probability mass spread uniformly over the
    buckets. Languages whose texts contain no letters are omitted.
    """
    num_buckets = 1 << bucket_bits
    rows = labelled.filter(F.col("lang").isNotNull())
    rows = rows.select(
        F.col("lang").cast("string"), batches.text_or_empty().alias("text")
    )
    if rows.select("lang").distinct().count() * num_buckets > MAX_MODEL_CELLS:
        raise ValueError(
            "Too many languages for this number of buckets; lower bucket_bits"
        )

    def count_ngrams(texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches.slice_batches(texts, "text", _SLICE_BYTES):
            for language in batch["lang"].unique().to_pylist():
                language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for bucket_ids in _ngram_buckets(
                    code_points.fold_code_points(language_texts, "LM")[0], bucket_bits
                ):
                    counts[language] += np.bincount(bucket_ids, minlength=num_buckets)
        for language, bucket_counts in counts.items():
            nonzero_buckets = np.flatnonzero(bucket_counts)
            columns = [
                pa.repeat(language, len(nonzero_buckets)),
                nonzero_buckets,
                bucket_counts[nonzero_buckets],
            ]
            yield pa.record_batch(columns, names=["lang", "bucket", "n"])

    partial_counts = batches.map_batches(
        rows, count_ngrams, "lang string, bucket bigint, n bigint"
    )
    total_counts = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(total_counts["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), num_buckets))
    language_ids = pc.index_in(
        total_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_ids, total_counts["bucket"].to_numpy()] = total_counts[
        "n"
    ].to_numpy()
    language_totals = counts.sum(axis=1)
    log_probs = np.log(
        (1 - smoothing) * counts / language_totals[:, None] + smoothing / num_buckets
    )
    return LanguageModel(
        languages,
        log_probs.astype(np.float32),
        np.log(language_totals / language_totals.sum()),
    )


def _sum_per_document(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, batches.lengths_to_offsets(lengths)[:-1], axis=-1)


def fit_proportions(
    likelihoods: np.ndarray, doc_lengths: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's most likely proportions of `allowed` languages and its log-likelihood.

    `likelihoods` has shape (languages, words) and covers consecutive documents of `doc_lengths`
    words. A document stops updating once it converges, so the rest of the batch does not affect it.
    """
    proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active = np.arange(len(doc_lengths))
    active_likelihoods = likelihoods
    while len(active):
        joint = (
            np.repeat(proportions[:, active], doc_lengths[active], axis=1)
            * active_likelihoods
        )
        updated = (
            _sum_per_document(joint / joint.sum(axis=0), doc_lengths[active])
            / doc_lengths[active]
        )
        unconverged = np.abs(updated - proportions[:, active]).max(axis=0) > _TOLERANCE
        proportions[:, active] = updated
        if not unconverged.all():
            active_likelihoods = active_likelihoods.compress(
                np.repeat(unconverged, doc_lengths[active]), axis=1
            )
            active = active[unconverged]
    marginals = (np.repeat(proportions, doc_lengths, axis=1) * likelihoods).sum(axis=0)
    return proportions, _sum_per_document(np.log(marginals), doc_lengths)


def select_languages(
    likelihoods: np.ndarray,
    doc_lengths: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the proportions of the language set with the highest penalised likelihood.

    Start with the best single language and add others in order of their unconstrained proportions.
    The unconstrained likelihood is an upper bound for every set, so most searches stop immediately.
    """
    num_languages = len(log_priors)
    doc_indices = np.arange(len(doc_lengths))
    language_cost = penalty + 0.5 * np.log(doc_lengths)
    priorities, upper_bound = fit_proportions(
        likelihoods, doc_lengths, np.ones((num_languages, len(doc_lengths)))
    )
    monolingual_scores = _sum_per_document(np.log(likelihoods), doc_lengths)
    best_language = (monolingual_scores + log_priors[:, None]).argmax(axis=0)
    priorities[best_language, doc_indices] = np.inf
    ranks = (-priorities).argsort(axis=0, kind="stable").argsort(axis=0)
    best_proportions = (ranks == 0).astype(np.float32)
    best_scores = monolingual_scores[best_language, doc_indices]
    for num_extra in range(1, num_languages):
        can_improve = upper_bound - num_extra * language_cost > best_scores
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, doc_lengths), axis=1
        )
        proportions, log_likelihoods = fit_proportions(
            active_likelihoods,
            doc_lengths[can_improve],
            ranks[:, can_improve] <= num_extra,
        )
        penalised_scores = log_likelihoods - num_extra * language_cost[can_improve]
        improved = penalised_scores > best_scores[can_improve]
        improved_docs = doc_indices[can_improve][improved]
        best_proportions[:, improved_docs], best_scores[improved_docs] = (
            proportions[:, improved],
            penalised_scores[improved],
        )
    return best_proportions


def _compute_word_likelihoods(
    codes: np.ndarray, word_lengths: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return a (languages, words) likelihood matrix, relative to each word's most likely language."""
    buckets_by_order = list(
        _ngram_buckets(codes, model.ngram_logs.shape[1].bit_length() - 1)
    )
    letter_log_probs = (
        sum(table.take(bucket_ids) for bucket_ids in buckets_by_order)
        for table in model.ngram_logs
    )
    log_probs = (
        np.array(
            [_sum_per_document(values, word_lengths) for values in letter_log_probs]
        )
        / _NGRAM_ORDERS
    )
    return np.exp(
        np.maximum(
            log_probs - log_probs.max(axis=0), -np.log(_MAX_WORD_ODDS, dtype=np.float32)
        )
    )


def _estimate_mixtures(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language proportions by letter count, and the top language's confidence."""
    proportions = np.zeros((len(model.languages), len(texts)))
    confidence = np.zeros(len(texts))
    codes, offsets = code_points.fold_code_points(texts, "LM")
    starts, stops = code_points.find_word_spans(codes)
    if not len(starts) or not model.languages:
        return proportions, confidence
    doc_lengths = np.diff(np.searchsorted(starts, offsets))
    word_lengths = stops - starts
    has_words = doc_lengths > 0
    doc_lengths = doc_lengths[doc_lengths > 0]
    likelihoods = _compute_word_likelihoods(codes, word_lengths, model)
    mixture_weights = select_languages(
        likelihoods, doc_lengths, model.log_priors, penalty
    )
    posteriors = np.repeat(mixture_weights, doc_lengths, axis=1) * likelihoods
    posteriors /= posteriors.sum(axis=0)
    letter_counts = _sum_per_document(posteriors * word_lengths, doc_lengths)
    proportions[:, has_words] = letter_counts / letter_counts.sum(axis=0)
    # Confidence compares the top language with the unselected ones on the words assigned to it.
    top_language = letter_counts.argmax(axis=0)
    top_posteriors = posteriors[
        np.repeat(top_language, doc_lengths), np.arange(len(word_lengths))
    ]
    log_joint = (
        _sum_per_document(np.log(likelihoods) * top_posteriors, doc_lengths)
        + model.log_priors[:, None]
    )
    log_odds = np.clip(
        log_joint - log_joint[top_language, np.arange(len(top_language))], -50, 50
    )
    confidence[has_words] = 1 / (
        1 + (np.exp(log_odds) * (mixture_weights == 0)).sum(axis=0)
    )
    has_letter = np.logical_or.reduceat(
        code_points.in_categories(codes, "L"), offsets[:-1]
    )
    return proportions * has_letter, confidence


def predict(texts: pa.Array, model: LanguageModel, penalty: float) -> list:
    """Return the `PREDICTION_SCHEMA` columns for a batch of texts."""
    proportions, confidence = _estimate_mixtures(texts, model, penalty)
    order = (-proportions.T).argsort(axis=1, kind="stable")
    sorted_proportions = np.take_along_axis(proportions.T, order, axis=1)
    is_present = sorted_proportions > 0
    offsets = batches.lengths_to_offsets(is_present.sum(axis=1))
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE], pa.string())
    language_ids = np.append(order[is_present], len(model.languages))
    return [
        labels.take(language_ids[np.where(is_present.any(axis=1), offsets[:-1], -1)]),
        sorted_proportions.max(axis=1, initial=0) * confidence,
        batches.to_list_array(offsets, labels.take(language_ids[:-1])),
        batches.to_list_array(offsets, sorted_proportions[is_present]),
    ]


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = 12.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns and the languages of its full `text`, without a shuffle.

    `languages` and their `proportions` by letter count are sorted by descending proportion, then by
    name. `lang_pred` is the top language, and `score` is its proportion times its confidence. Each
    additional language costs `penalty` plus half the log of the word count, in nats. The result is
    `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Duplicate rows are preserved.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return batches.derive_columns(
        documents,
        batches.text_or_empty(),
        lambda texts: predict(texts, broadcast_model.value, penalty),
        PREDICTION_SCHEMA,
        keep,
        _SLICE_BYTES,
    )
