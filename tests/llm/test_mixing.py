"""Test raking (iterative proportional fitting) against a pandas reference, and sampling against its targets."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    document,
    documents,
    edge_case_rows,
    plain,
    get_executed_plan,
    generate_text,
)
from tramline.llm import corpus, mixing
from tramline.llm.mixing import MARGINS, MixConfig, plan_mix, sample_mix

TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"a": 1, "b": 1},
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents skewed towards one source, with correlated margins. The text column holds the topic."""
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        (source,) = rng.choices(["web", "books", "code"], [7, 2, 1])
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        topic = "a" if rng.random() < (0.7 if lang == "en" else 0.4) else "b"
        rows.append(
            {**document(doc_id, topic, lang, source), "n_chars": rng.randint(1, 100)}
        )
    return documents(spark, rows)


def collect_mix_plan(docs, config: MixConfig) -> pd.DataFrame:
    return plan_mix(docs, config, topic=col("text"), tokens=col("n_chars")).toPandas()


def expected_tokens(mix_plan: pd.DataFrame, margin: str) -> pd.Series:
    return (
        (mix_plan["n_tokens"] * mix_plan["probability"]).groupby(mix_plan[margin]).sum()
    )


def test_probabilities_match_reference_raking_and_sample_meets_targets(skewed):
    mix_plan = collect_mix_plan(skewed, MixConfig(0.15, TARGETS, tolerance=1e-6))
    cells = mix_plan.groupby(list(MARGINS), as_index=False).agg(
        {"n_tokens": "sum", "probability": "first"}
    )
    raked = cells["n_tokens"].astype(float)
    for margin in MARGINS * 50:
        target_tokens = (
            cells[margin].map(TARGETS[margin])
            / sum(TARGETS[margin].values())
            * 0.15
            * cells["n_tokens"].sum()
        )
        raked *= target_tokens / raked.groupby(cells[margin]).transform("sum")
    assert np.allclose(cells["probability"], raked / cells["n_tokens"], rtol=1e-4)

    sample = mix_plan[mix_plan["sampled"]]
    for margin, weights in TARGETS.items():
        shares = sample.groupby(margin)["n_tokens"].sum() / sample["n_tokens"].sum()
        assert dict(shares * sum(weights.values())) == pytest.approx(weights, rel=0.1)


def test_fully_samples_scarce_source_and_excludes_unlisted_source(skewed):
    mix_plan = collect_mix_plan(
        skewed, MixConfig(0.4, {"source": {"web": 1, "code": 1, "absent": 5}})
    )
    allocated = expected_tokens(mix_plan, "source")
    available = mix_plan.groupby("source")["n_tokens"].sum()
    assert mix_plan["probability"].between(0, 1).all()
    assert allocated["books"] == 0
    assert [allocated["code"], allocated.sum()] == pytest.approx(
        [available["code"], 0.4 * available.sum()], rel=0.005
    )


def test_redistributes_token_budget_as_sources_are_exhausted(spark):
    sizes = {"a": 10, "b": 140, "c": 180, "d": 670}
    docs = documents(
        spark,
        [
            document(size, "word " * size, "en", source)
            for source, size in sizes.items()
        ],
    )
    mix_plan = plan_mix(docs, MixConfig(0.52, flattening=0)).selectExpr(
        "source", "n_tokens * probability"
    )
    assert dict(mix_plan.collect()) == pytest.approx(
        {"a": 10, "b": 140, "c": 180, "d": 190}
    )


def test_probabilities_meet_targets_when_cells_exceed_broadcast_limit(
    skewed, monkeypatch
):
    for module in (corpus, mixing):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 0)
    # Disallow window functions, which would send all cells for a hot key to a single task.
    monkeypatch.delattr(mixing, "Window")
    mix_plan = collect_mix_plan(skewed, MixConfig(0.3))
    for margin in MARGINS:
        sqrt_tokens = mix_plan.groupby(margin)["n_tokens"].sum() ** 0.5
        target_tokens = (
            sqrt_tokens / sqrt_tokens.sum() * 0.3 * mix_plan["n_tokens"].sum()
        )
        assert np.allclose(expected_tokens(mix_plan, margin), target_tokens, rtol=0.003)


@pytest.mark.parametrize(
    ("source", "is_broadcast"),
    [("web", True), ("web" * 500, False)],
    ids=["short", "long"],
)
def test_broadcast_limit_accounts_for_category_name_bytes(
    spark, set_conf, monkeypatch, source, is_broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(mixing, "_SWEEPS_PER_JOB", 1)
    mix_plan = plan_mix(documents(spark, [document(1, "a b", "en", source)]))
    assert ("Broadcast" in get_executed_plan(mix_plan)) == is_broadcast
    assert mix_plan.first().probability == 0.5


def test_conflicting_targets_are_logged_and_source_takes_precedence(spark, caplog):
    docs = documents(
        spark, [document(1, "a", "en", "web"), document(2, "a", "de", "books")]
    )
    config = MixConfig(
        0.5,
        {"source": {"web": 3, "books": 1}, "lang": {"en": 1, "de": 3}},
        max_sweeps=6,
    )
    assert dict(
        plan_mix(docs, config).select("doc_id", "probability").collect()
    ) == pytest.approx({1: 0.75, 2: 0.25})
    assert "does not meet" in caplog.text


def test_plan_and_sample_agree_on_edge_case_rows(spark):
    rows = [
        *(document(doc_id, generate_text(doc_id)) for doc_id in range(60)),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    config = MixConfig(max_sweeps=6)
    mix_plan = plan_mix(docs, config).collect()
    expected_counts = Counter(
        (row["doc_id"], len((row["text"] or "").encode().split())) for row in rows
    )
    assert Counter((row.doc_id, row.n_tokens) for row in mix_plan) == expected_counts
    assert len({row for row in mix_plan if row.doc_id == 9009}) == 1
    assert [
        row.probability for row in mix_plan if row.source is None and row.lang is None
    ] == [0]
    sampled_ids = Counter(
        row[0] for row in plain(sample_mix(docs.repartition(5), config))
    )
    assert sampled_ids and sampled_ids == Counter(
        row.doc_id for row in mix_plan if row.sampled
    )


def test_empty_input_returns_no_rows(spark):
    assert plain(sample_mix(documents(spark, []))) == []


@pytest.mark.parametrize(
    "settings",
    [{"token_share": 0}, {"targets": {"year": {"a": 1}}}, {"targets": {"lang": {}}}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
