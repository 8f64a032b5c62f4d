"""Quality filtering with two fixed thresholds and robust multivariate outlier detection per language and source.

Typical text statistics vary by origin, so there are no per-statistic thresholds beyond the two fixed ones. A
document is rejected if its feature vector is far from the minimum covariance determinant (MCD) estimate for its
peer group. The assessment reads the texts once and never shuffles them.
"""

import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tramline.llm.corpus import row_key, anti_join_keys
from tramline.llm.mcd import chi2_quantile, fit_mcd, squared_mahalanobis_distance
from tramline.llm.tasks import map_column
from tramline.session import register_pickle_by_value
from tramline.sources.scratch import materialize, materialize_with_count

register_pickle_by_value(__name__)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNTS = ("n_lines", "n_capitals", "n_non_letters")

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()

# Maps each variance-stabilized feature expression to its scale, the smallest meaningful difference.
_FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.05,
}
# Grouping keys in fallback order. Each document is compared with the first group that is large enough.
_PEER_GROUP_KEYS = {"source": ("lang", "source"), "language": ("lang",), "corpus": ()}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeated_percent: int = 50
    # Fraction of documents that would be kept if the feature vectors were normally distributed.
    confidence: float = 0.999999
    min_peers: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the :func:`text_counts` statistics and the quality result for each row of ``docs``.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty texts. All others
    get a Mahalanobis ``distance`` from their peer group, named in ``peers``. This is the documents with the same
    language and source, falling back to the language and then the corpus if there are fewer than ``min_peers``.
    If the corpus is also too small, both columns are null and ``kept`` is true. A null language or source is
    treated as a regular value, and null ids are preserved. Duplicate rows are counted separately and get the same
    result. Empty input produces empty output.
    """
    return _evaluate_quality_rules(docs, rules).select(
        "key.doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        *EXTRA_COUNTS,
        "peers",
        "distance",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    rejected_keys = (
        _evaluate_quality_rules(docs, rules).where("NOT kept").select("key").distinct()
    )
    return anti_join_keys(
        docs, _document_key(), *materialize_with_count(rejected_keys, "rejected")
    )


def text_counts(text: str | None) -> tuple[int, ...]:
    """Compute ``BASE_COUNTS`` and ``EXTRA_COUNTS`` for the full text, splitting words on ASCII whitespace.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier line. A word counts as repeated if
    it is part of a word trigram that occurs more than once. Uppercase and non-letter counts cover ASCII only.
    """
    text = text or ""
    text_bytes = text.encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]

    def count_chars(characters: bytes) -> int:
        return len(text_bytes) - len(text_bytes.translate(None, characters))

    return (
        len(words),
        len(text) - count_chars(_WHITE_SPACE),
        count_chars(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_chars(_CAPITALS),
        count_chars(_NON_LETTERS),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    starts = (
        [start for start, trigram in enumerate(trigrams) if trigram in repeated]
        if repeated
        else []
    )
    return len({start + offset for start in starts for offset in range(3)})


def _document_key() -> Column:
    return row_key("text", "lang", "source")


def _evaluate_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    strata = [
        xxhash64(lit(name), *columns, *map(isnull, columns))
        for name, columns in _PEER_GROUP_KEYS.items()
    ]
    texts = docs.select(
        _document_key().alias("key"), array(*strata).alias("strata"), "text"
    )
    schema = ", ".join(f"{name} bigint" for name in BASE_COUNTS + EXTRA_COUNTS)
    counts = materialize(
        map_column(texts, "text", schema, lambda: text_counts), "text-counts"
    )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    feature_vector = array(
        *(expr(feature) / scale for feature, scale in _FEATURES.items())
    )
    doc_stats = counts.withColumns(
        {
            "base_failed": base_failed,
            "x": when(~base_failed & (n_words > 0), feature_vector),
        }
    )

    points = doc_stats.where("x IS NOT NULL").select(
        "x", explode("strata").alias("stratum")
    )
    models = fit_mcd(points, len(_FEATURES), rules.min_peers)
    for level, peer_group in enumerate(_PEER_GROUP_KEYS):
        group_score = struct(
            lit(peer_group).alias("peers"),
            squared_mahalanobis_distance(len(_FEATURES)).alias("d2"),
        )
        doc_stats = (
            doc_stats.join(models, col("strata")[level] == col("stratum"), "left")
            .withColumn(
                peer_group,
                when(col("x").isNotNull() & col("stratum").isNotNull(), group_score),
            )
            .drop(*models.columns)
        )
    selected_score = coalesce(*_PEER_GROUP_KEYS)
    is_inlier = coalesce(
        selected_score["d2"] <= chi2_quantile(rules.confidence, len(_FEATURES)),
        lit(True),
    )
    return doc_stats.withColumns(
        {
            "peers": selected_score["peers"],
            "distance": sqrt(selected_score["d2"]),
            "kept": ~col("base_failed") & is_inlier,
        }
    )
