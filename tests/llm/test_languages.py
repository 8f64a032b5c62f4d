"""Test language identification on synthetic texts with known language proportions and on held-out documents."""

import zlib
from collections import Counter

import pytest

from tests.llm.samples import (
    SYLLABLES,
    document,
    documents,
    edge_case_rows,
    generate_text,
)
from tramline.llm.corpus import load
from tramline.llm.languages import identify_languages, train_language_model
from tramline.llm.queries import language_mixtures


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        document(seed, generate_text(seed, 300, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    invalid_rows = [
        document(1, None, "xx"),
        document(2, "123", "yy"),
        document(3, "text", None),
    ]
    return train_language_model(documents(spark, [*rows, *invalid_rows]))


def test_detects_languages_and_proportions(spark, model):
    word_counts = [
        {"de": 200},
        {"en": 300, "de": 100},
        {"ru": 200, "en": 150, "de": 60},
        {"en": 2000, "de": 1},
        {"ru": 1},
    ]
    doc_segments = [
        {lang: generate_text(99, n_words, lang) for lang, n_words in counts.items()}
        for counts in word_counts
    ]
    docs = documents(
        spark,
        [
            document(i, " ".join(segments.values()), None)
            for i, segments in enumerate(doc_segments)
        ],
    )
    assert model.languages == ["de", "en", "ru"]
    for row, segments in zip(
        sorted(identify_languages(docs, model).collect()), doc_segments, strict=True
    ):
        total_bytes = len("".join(segments.values()).encode())
        shares = {
            lang: share
            for lang, text in segments.items()
            if (share := len(text.encode()) / total_bytes) > 0.01
        }
        assert dict(row.mixture) == pytest.approx(shares, abs=0.03)
        assert row.lang_pred == max(shares, key=shares.get)
        assert row.score == pytest.approx(max(shares.values()), abs=0.05)


def test_handles_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), document(1, "12 + 3 = ²½ 😀"), document(2, "a")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row["doc_id"] for row in rows
    )
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0, [])} == {
        1,
        9001,
        9002,
        9003,
        None,
    }
    assert {
        row.lang_pred for row in predictions if row.doc_id in (9004, 9007, 9009)
    } == {"en"}
    assert all(0 <= row.score <= 1 for row in predictions)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_breaks_ties_by_lowest_label(spark):
    docs = documents(
        spark, [document(1, "same text", "b"), document(2, "same text", "a")]
    )
    prediction = identify_languages(docs, train_language_model(docs)).first()
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(0.5))


def test_predicts_undetermined_without_training_data(spark):
    predictions = identify_languages(
        documents(spark, [document(1, "text")]),
        train_language_model(documents(spark, [])),
    )
    assert predictions.collect() == [(1, "und", 0, [])]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = (
        language_mixtures(spark, sample_dir)
        .join(load(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)
