"""Test URL rule matching and boosted-tree accuracy on unseen hosts. All URLs are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.samples import get_executed_plan, generate_text, with_conflicting_columns
from tests.rows import columns
from tramline.llm.boosting import BoostingConfig, fit_log_odds
from tramline.llm.queries import URL_RULES, url_verdicts
from tramline.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    entropy,
    classify_urls,
    train_url_model,
)


def made_up_url(seed: int) -> tuple[str, bool]:
    """Generate a ``(url, blocked)`` pair. A blocked URL is anomalous only in its host, query string or TLD."""
    rng = random.Random(seed)
    domain, *path_segments = re.findall("[a-z]+", generate_text(seed, 4).lower())
    tld = rng.choice(["example", "test"])
    query = ""
    variant = rng.randrange(6)
    if variant == 0:
        domain = "".join(rng.choices(string.ascii_lowercase + string.digits * 2, k=18))
    elif variant == 1:
        query = "?" + "&".join(f"p{i}={rng.randrange(99)}" for i in range(5))
    elif variant == 2:
        tld = "invalid"
    return (
        f"https://{domain}.{tld}/{'/'.join(path_segments[: rng.randint(0, 3)])}{query}",
        variant < 3,
    )


@pytest.fixture(scope="module")
def model(spark):
    urls, labels = zip(
        *map(made_up_url, range(3000)),
        made_up_url(1),
        (None, True),
        ("https://a.test/", None),
    )
    labelled_df = with_conflicting_columns(columns(spark, url=urls, blocked=labels))
    return train_url_model(labelled_df, BoostingConfig(max_training_rows=1000))


def test_classifies_unseen_urls_from_lexical_features(spark, model):
    urls, labels = zip(*map(made_up_url, range(5000, 6000)))
    actual = sorted(
        classify_urls(
            columns(spark, page_id=list(range(1000)), url=urls), model
        ).collect()
    )
    assert (
        sum(
            (row.verdict == BLOCK) == label
            for row, label in zip(actual, labels, strict=True)
        )
        > 980
    )


def test_url_parsing_and_rule_matching(spark, model):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("://net/", "net", "/", "net/", BLOCK),
        (
            "ftp://example.com/de/\n://x",
            "example.com",
            "/de/\n://x",
            "example.com/de/",
            BLOCK,
        ),
        (
            "http://É.org/fr/" + "a" * 100_000,
            "É.org",
            "/fr/" + "a" * 100_000,
            "org/fr/",
            ALLOW,
        ),
        ("http://tie.test/", "tie.test", "/", "tie.test/", BLOCK),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://example.net:80/", "example.net:80", "/", None),
        ("http://internet/", "internet", "/", None),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    ids = [*range(len(cases)), 0, None]
    urls = [case[0] for case in [*cases, cases[0], cases[0]]]
    rules = (*URL_RULES, UrlRule(ALLOW, "tie.test"), UrlRule(BLOCK, "tie.test"))
    actual = classify_urls(
        with_conflicting_columns(columns(spark, page_id=ids, url=urls)), model, rules
    ).collect()
    assert Counter(row.page_id for row in actual) == Counter(ids)
    for row in actual:
        _, *expected = cases[row.page_id or 0]
        model_verdict = [] if row.rule else [BLOCK if row.block_score > 0.5 else ALLOW]
        assert list(row[1:5]) == expected + model_verdict


def test_model_trained_on_empty_data_defaults_to_allow(spark):
    empty_df = spark.createDataFrame([], "page_id bigint, url string, blocked boolean")
    model = train_url_model(empty_df)
    assert classify_urls(empty_df, model).collect() == []
    assert (
        classify_urls(columns(spark, page_id=[1], url=["http://a.test/"]), model)
        .first()
        .verdict
        == ALLOW
    )


def test_entropy(spark):
    texts = ["", "aaaa", "abab", "é😀bé", "http://a.test/"]
    expected = [
        sum(n / len(text) * math.log2(len(text) / n) for n in Counter(text).values())
        for text in texts
    ]
    actual = columns(spark, text=texts).select(entropy(col("text"))).collect()
    assert [value for (value,) in actual] == pytest.approx(expected)


def test_boosted_trees_learn_feature_interaction(spark):
    grid_df = spark.range(900).selectExpr(
        "id", "id % 30 AS a", "id DIV 30 AS b", "(a < 10) != (b < 20) AS label"
    )
    log_odds = fit_log_odds(grid_df, ["a", "b"], "id")
    assert grid_df.where((expr(log_odds) > 0) != col("label")).count() == 0


def test_blocks_sample_spam_hosts_without_python_udfs(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow", get_executed_plan(verdicts_df))
    predictions_pdf = verdicts_df.where("rule IS NULL").toPandas()
    is_spam = predictions_pdf["host"].str.contains("casino|bets|pills|ads-|adult|spam")
    assert (
        is_spam.any()
        and ((predictions_pdf["verdict"] == BLOCK) == is_spam).mean() > 0.98
    )
