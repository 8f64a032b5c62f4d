"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed byte 4-grams, and each document as a mixture of languages.
Mixture weights are estimated by expectation-maximisation (EM). Languages are selected greedily: start with the most
likely one, then keep adding another while the log-likelihood gain exceeds the penalty.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tramline.llm.tasks import map_column, broadcast_with_worker_cache, slice_batches
from tramline.session import register_pickle_by_value
from tramline.sources.scratch import materialize

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_NGRAM_SIZE = 4
_BUCKET_BITS = 17
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)
_NON_LETTERS = (string.digits + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
# Weight of the background distribution in each language, to allow for names, loanwords and unseen n-grams.
_SMOOTHING_WEIGHT = 0.02
# EM stops once the log-likelihood is provably within this tolerance of its maximum.
_TOLERANCE, _MAX_ITERATIONS = 0.05, 500


@dataclass(frozen=True, eq=False)
class LanguageModel:
    languages: list[str]
    # The probability of each bucket (row) in each language (column).
    likelihoods: np.ndarray


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model from full-text n-gram counts per ``lang``, skipping rows with a null ``lang`` or ``text``.

    Tasks emit only counts. The model takes half a megabyte per language regardless of corpus size.
    Raises an error if there are more than ``max_languages`` distinct labels.
    """
    partial_counts = (
        labelled_df.select(col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(
            lambda batches: _count(batches, max_languages),
            "lang string, bucket int, n bigint",
        )
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
        "ngram-counts",
    )
    languages = sorted(
        lang for (lang,) in counts.select("lang").distinct().take(max_languages + 1)
    )
    _validate_language_count(len(languages), max_languages)

    likelihoods = np.zeros((1 << _BUCKET_BITS, len(languages)))
    if languages:
        count_table = counts.select(
            "bucket", array_position(lit(languages), col("lang")) - 1, "n"
        ).toArrow()
        bucket, lang_idx, n = (column.to_numpy() for column in count_table.columns)
        likelihoods[bucket, lang_idx] = n
        likelihoods /= likelihoods.sum(axis=0)
        background = (
            likelihoods.mean(axis=1, keepdims=True) + 1 / len(likelihoods)
        ) / 2
        likelihoods = (
            1 - _SMOOTHING_WEIGHT
        ) * likelihoods + _SMOOTHING_WEIGHT * background
    return LanguageModel(languages, likelihoods.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the full-text language ``mixture`` for each row of ``docs``.

    ``mixture`` lists ``lang`` and ``share`` by descending share, then ascending label; ``lang_pred`` is the first.
    ``score`` is its share times the confidence that no language outside the mixture fits better. Each additional
    language must improve the log-likelihood by ``penalty`` per n-gram, on top of the Bayesian information
    criterion (BIC) penalty.

    If the text is null or has no letters, or the model has no languages, the result is ``und`` with a score of 0
    and an empty mixture. Only the text is used, so null ids and duplicate rows are preserved.
    """
    get_estimator = broadcast_with_worker_cache(
        docs.sparkSession,
        lambda model_args: _LanguageMixtureEstimator(*model_args, penalty),
        (model.languages, model.likelihoods),
    )
    schema = "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
    return map_column(
        docs.select("doc_id", "text"), "text", schema, lambda: get_estimator().identify
    )


class _LanguageMixtureEstimator:
    def __init__(self, languages: list[str], likelihoods: np.ndarray, penalty: float):
        self._languages = languages
        self._likelihoods = likelihoods
        self._penalty = penalty

    def identify(self, text: str | None) -> tuple:
        if not self._languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, []
        buckets, counts = np.unique(_hash_ngrams(text), return_counts=True)
        likelihoods = self._likelihoods.take(buckets, axis=0).T.astype(float, order="C")
        counts = counts.astype(float)
        # Scale the BIC penalty: overlapping n-grams count each byte _NGRAM_SIZE times, overstating the evidence.
        min_gain = (
            _NGRAM_SIZE * math.log(counts.sum()) / 2 + self._penalty * counts.sum()
        )

        monolingual_logliks = np.log(likelihoods) @ counts
        selected = [int(monolingual_logliks.argmax())]
        weights = np.ones(1)
        loglik = monolingual_logliks.max()
        while len(selected) < len(self._languages):
            # Try the language that improves the log-likelihood most when given a mixture weight of 0.1.
            candidate_scores = (
                np.log(9 + likelihoods / (weights @ likelihoods[selected])) @ counts
            )
            candidate_scores[selected] = -np.inf
            new_selected = [*selected, int(candidate_scores.argmax())]
            new_weights, new_loglik = _fit_mixture_weights(
                likelihoods[new_selected],
                counts,
                np.append(0.9 * weights, 0.1),
                loglik + min_gain,
            )
            if new_loglik <= loglik + min_gain:
                break
            selected = new_selected
            weights = new_weights
            loglik = new_loglik

        ranked = sorted(zip(selected, weights), key=lambda entry: (-entry[1], entry[0]))
        top_idx, top_weight = ranked[0]
        competing_logliks = (
            np.delete(monolingual_logliks, [lang_idx for lang_idx, _ in ranked[1:]])
            / _NGRAM_SIZE
        )
        confidence = math.exp(
            monolingual_logliks[top_idx] / _NGRAM_SIZE
            - np.logaddexp.reduce(competing_logliks)
        )
        mixture = [
            {"lang": self._languages[lang_idx], "share": weight}
            for lang_idx, weight in ranked
        ]
        return self._languages[top_idx], min(top_weight * confidence, 1.0), mixture


def _fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray, weights: np.ndarray, min_loglik: float
) -> tuple[np.ndarray, float]:
    """Return EM-fitted mixture weights and the log-likelihood, stopping early if ``min_loglik`` cannot be exceeded."""
    total = counts.sum()
    for _ in range(_MAX_ITERATIONS):
        mixture_probs = weights @ likelihoods
        loglik = np.log(mixture_probs) @ counts
        update_factors = likelihoods @ (counts / mixture_probs) / total
        # Upper bound on the remaining log-likelihood gain, by Jensen's inequality.
        max_gain = total * math.log(update_factors.max())
        weights = weights * update_factors
        if max_gain < _TOLERANCE or loglik + max_gain <= min_loglik:
            break
    return weights, loglik


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of each n-gram of the lowercased words, padded so even one letter yields n-grams."""
    data = (
        b"  " + b" ".join(text.lower().encode().translate(_TO_SPACES).split()) + b"  "
    )
    ngrams = np.ndarray(len(data) - _NGRAM_SIZE + 1, "<u4", data, strides=1)
    return (ngrams * _HASH_MULTIPLIER) >> np.uint32(32 - _BUCKET_BITS)


def _count(
    batches: Iterator[pa.RecordBatch], max_languages: int
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in slice_batches(batches):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if any(map(str.isalpha, text)):
                np.add.at(counts[lang], _hash_ngrams(text), 1)
                _validate_language_count(len(counts), max_languages)
    for lang, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, buckets.size),
                "bucket": buckets.astype(np.int32),
                "n": bucket_counts[buckets],
            }
        )


def _validate_language_count(num_languages: int, max_languages: int) -> None:
    if num_languages > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
