"""Test text statistics against a reference implementation, and outlier detection on synthetic low-quality text."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import document, documents, edge_case_rows, plain, generate_text
from tests.rows import columns
from tramline.llm import corpus
from tramline.llm.mcd import chi2_quantile, fit_mcd
from tramline.llm.quality import assess_quality, filter_by_quality, text_counts
from tramline.llm.queries import quality_outliers


def reference_text_counts(text: str | None) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    text = text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    n_repeat_words = sum(
        any(
            trigram_counts[tuple(words[i : i + 3])] > 1
            for i in range(max(position - 2, 0), position + 1)
        )
        for position in range(len(words))
    )
    n_duplicate_lines = sum(count - 1 for count in Counter(lines).values())
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_duplicate_lines,
        n_repeat_words,
    )


def table(seed: int) -> str:
    return generate_text(seed).replace(" ", "| ")


@given(st.text("ab#<é😀 \n\t\r\v\x1c\x85\u00a0", max_size=60))
def test_text_counts_match_reference(text):
    assert text_counts(text)[:5] == reference_text_counts(text)


def test_chi_square_quantiles():
    assert chi2_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-3)
    assert chi2_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-3)


def test_mcd_is_robust_to_large_outlier_cluster(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[900.0, 500.0], [500.0, 400.0]])
    inliers = rng.multivariate_normal([100, -50], covariance, 7000)
    points = [
        *inliers,
        *rng.normal([160, -120], 5, (3000, 2)),
        *[[7.0, 7.0]] * 40,
        *inliers[:5],
    ]
    strata = [1] * 10_000 + [2] * 40 + [3] * 5
    models_df = fit_mcd(
        columns(spark, stratum=strata, x=[list(x) for x in points]).repartition(3),
        2,
        min_points=30,
    )
    contaminated_fit, constant_fit = sorted(models_df.collect())

    whitening = np.reshape(contaminated_fit.whitening, (2, 2))
    assert contaminated_fit.centre == pytest.approx([100, -50], abs=2)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.15)
    assert constant_fit.centre + constant_fit.whitening == pytest.approx(
        [7, 7, 1, 0, 0, 1]
    )


def test_outliers_are_detected_within_peer_groups(spark, monkeypatch):
    prose_rows = [document(doc_id, generate_text(doc_id)) for doc_id in range(80)]
    table_rows = [
        document(doc_id, table(doc_id), source="tables") for doc_id in range(100, 140)
    ]
    low_quality_rows = [
        document(200, table(200)),
        document(201, generate_text(201).upper()),
        document(202, generate_text(202), source="tables"),
        document(203, table(203), source="tiny"),
        document(204, "buy it now " * 40),
        document(205, generate_text(205, 49)),
    ]
    rows = [
        *prose_rows,
        *table_rows,
        *low_quality_rows,
        document(300, generate_text(300, 50), source="tiny"),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    actual = assess_quality(docs_df).collect()

    expected = Counter(
        (row["doc_id"], *reference_text_counts(row["text"])) for row in rows
    )
    assert Counter(row[:6] for row in actual) == expected
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in actual
    )
    rejected_ids = [*range(200, 206), 9001, 9002, 9003, None, 9008, -1]
    assert Counter(row.doc_id for row in actual if not row.kept) == Counter(
        rejected_ids
    )
    peer_groups = {row.doc_id: row.peers for row in actual}
    assert [peer_groups[doc_id] for doc_id in (0, 300, 9004, 9001)] == [
        "source",
        "language",
        "corpus",
        None,
    ]

    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    filtered = plain(filter_by_quality(docs_df))
    assert Counter(row[0] for row in filtered) == Counter(
        row.doc_id for row in actual if row.kept
    )


def test_rejects_digit_heavy_text_but_keeps_prose_with_some_numbers(spark):
    # Synthetic text: replace lowercase letters in some words with digits, so only the non-letter feature deviates.
    def generate_numeric_text(seed: int, tenths: int) -> str:
        words = generate_text(seed, 300).split(" ")
        numeric_words = [
            re.sub("[a-z]", lambda match: str(ord(match[0]) % 10), word)
            for word in words
        ]
        return " ".join(
            numeric_words[i] if i % 10 < tenths else word
            for i, word in enumerate(words)
        )

    numeric_tenths = [0] * 60 + [1, 3, 4]
    rows = [
        document(doc_id, generate_numeric_text(doc_id, tenths))
        for doc_id, tenths in enumerate(numeric_tenths)
    ]
    actual = assess_quality(documents(spark, rows)).collect()
    assert not any(row.base_failed or row.n_symbols for row in actual)
    assert sorted(numeric_tenths[row.doc_id] for row in actual if not row.kept) == [
        3,
        4,
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("size", [0, 3])
def test_keeps_documents_when_corpus_is_too_small_to_fit_model(spark, size):
    docs_df = documents(
        spark, [document(doc_id, generate_text(doc_id)) for doc_id in range(size)]
    )
    assert len(plain(filter_by_quality(docs_df))) == size


def test_predictions_match_sample_labels(spark, sample_dir):
    labelled_df = quality_outliers(spark, sample_dir).join(
        corpus.load(spark, sample_dir, "labels"), "doc_id"
    )
    predictions_pdf = labelled_df.where("n_words >= 50").toPandas()
    assert (predictions_pdf["kept"] == (predictions_pdf["quality"] == 1)).mean() > 0.99
