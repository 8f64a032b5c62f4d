"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents are aggregated into a contingency table with one cell per (source, language, topic). Iterative
proportional fitting, or raking (Deming and Stephan, 1940), rescales the cell weights to each margin in turn until
all targets are met. A cell's weight, capped at 1, is the sampling probability of its documents. Only built-in
functions are used. If the cell table is small enough to broadcast, raking runs in a single task and texts are not
shuffled. Otherwise (e.g. when every web host is a source), each step is an aggregation and a join, so no task has
to hold an entire margin.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tramline.llm.corpus import BROADCAST_BYTES, uniform, unique_column_name
from tramline.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

MARGINS = ("source", "lang", "topic")

# Estimated fixed overhead per cell. The size of its margin values is measured separately.
_CELL_BYTES = 256
_SWEEPS_PER_JOB = 6
# Cap the weights, which would otherwise diverge when the targets are infeasible.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class MixConfig:
    # Fraction of the corpus's tokens to sample.
    token_share: float = 0.5
    # Relative weight of each value, per margin. Unlisted values and nulls get a weight of 0.
    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    # Exponent applied to token counts for margins without targets: 1 preserves the shares, 0 makes them uniform.
    flattening: float = 0.5
    # Maximum relative error for each target.
    tolerance: float = 0.002
    max_sweeps: int = 60
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.token_share <= 1:
            raise ValueError("token_share must be above 0 and at most 1")
        for margin, weights in self.targets.items():
            if (
                margin not in MARGINS
                or not any(weights.values())
                or min(weights.values()) < 0
            ):
                raise ValueError(
                    f"targets need a margin among {MARGINS} and weights that are not negative or all 0"
                )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null. This is the default token count."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def vocabulary_topic(text: Column, num_topics: int = 8) -> Column:
    """Derive a pseudo-topic for unlabelled corpora by bucketing the MinHash of a text's long words.

    Texts that share more long words are more likely to share a bucket. Returns null if there are no long words.
    """
    long_words = regexp_extract_all(text, lit(r"(?<!\S)\S{8,}+"), 0)
    return pmod(
        array_min(transform(long_words, lambda word: xxhash64(word))), lit(num_topics)
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    topic: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, the three margins, ``n_tokens``, ``probability`` and ``sampled`` for each row of ``docs``.

    ``topic`` and ``tokens`` default to :func:`vocabulary_topic` and :func:`word_count` of the full text. Null is
    treated as a regular margin value. A null or empty text contributes no tokens and is sampled at its cell's rate;
    a cell with no tokens is never sampled. Sampling hashes the seed, id and text, so it is deterministic, supports
    null ids, and gives duplicate rows the same result. Empty input produces empty output.

    If a value has too few tokens to meet its target, the shortfall is redistributed across the margin's other
    values. If the margins conflict, a warning is logged and the source targets take precedence.
    """
    cell, tokens = _cell_and_token_columns(topic, tokens)
    doc_cells = docs.select(
        "doc_id",
        cell.alias("cell"),
        tokens.alias("n_tokens"),
        _uniform_draw(config).alias("draw"),
    )
    doc_cells = materialize(doc_cells, "mix-documents")
    return doc_cells.join(
        _compute_sampling_probabilities(doc_cells, config), "cell"
    ).select(
        "doc_id",
        "cell.*",
        "n_tokens",
        "probability",
        (col("draw") < col("probability")).alias("sampled"),
    )


def sample_mix(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    topic: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the rows sampled by :func:`plan_mix`, with all columns unchanged."""
    cell, tokens = _cell_and_token_columns(topic, tokens)
    key_col = unique_column_name(docs, "cell")
    probability_col = unique_column_name(docs, "probability")
    cells = _compute_sampling_probabilities(
        docs.select(cell.alias("cell"), tokens.alias("n_tokens")), config
    ).toDF(key_col, probability_col)
    return docs.join(
        cells,
        (cell == col(key_col)) & (_uniform_draw(config) < col(probability_col)),
        "left_semi",
    )


def _cell_and_token_columns(
    topic: Column | None, tokens: Column | None
) -> tuple[Column, Column]:
    text = col("text")
    values = (
        col("source"),
        col("lang"),
        vocabulary_topic(text) if topic is None else topic,
    )
    cell = struct(
        *(value.cast("string").alias(margin) for margin, value in zip(MARGINS, values))
    )
    return cell, (
        word_count(text) if tokens is None else greatest(tokens.cast("bigint"), lit(0))
    )


def _uniform_draw(config: MixConfig) -> Column:
    return uniform(lit(config.seed), "doc_id", "text")


def _compute_sampling_probabilities(
    doc_cells: DataFrame, config: MixConfig
) -> DataFrame:
    grouped = doc_cells.groupBy(
        *(col("cell")[margin].alias(margin) for margin in MARGINS)
    )
    cells = materialize(grouped.agg(F.sum("n_tokens").alias("tokens")), "mix-cells")
    (estimated_bytes,) = cells.select(
        F.sum(_CELL_BYTES + octet_length(concat_ws("", *MARGINS)))
    ).first()
    can_broadcast = (estimated_bytes or 0) <= BROADCAST_BYTES

    targets = _compute_token_targets(cells, config)
    weighted_cells = cells.withColumn("weight", lit(float(config.token_share)))
    for margin in MARGINS:
        margin_targets = targets.where(col("margin") == margin).select(
            "value", col("target").alias(f"{margin}_target")
        )
        weighted_cells = _join_on_value(weighted_cells, margin, margin_targets)
    weighted_cells = materialize(weighted_cells, "mix-cells")

    for _ in range(0, config.max_sweeps, _SWEEPS_PER_JOB):
        weighted_cells, unconverged_count = materialize_with_count(
            _run_raking_iterations(weighted_cells, can_broadcast),
            "mix-cells",
            col("error") > config.tolerance,
        )
        if not unconverged_count:
            break
    else:
        log.warning(
            "the mix does not meet all targets after %d sweeps", config.max_sweeps
        )

    probability = when(col("tokens") > 0, least("weight", lit(1.0))).otherwise(0.0)
    result = weighted_cells.select(
        struct(*MARGINS).alias("cell"), probability.alias("probability")
    )
    return broadcast(result) if can_broadcast else result


def _compute_token_targets(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the token ``target`` for each ``value`` of each ``margin`` by water-filling.

    A target is the value's weight times a per-margin scale factor, capped at its available tokens. The initial
    factor assumes no value is capped. The shortfall of capped values is redistributed to the others, increasing
    the factor, until no more values reach their cap.
    """
    available_tokens = col("supply")
    weight = col("weight")
    pairs = array(
        *(
            struct(lit(margin).alias("margin"), col(margin).alias("value"))
            for margin in MARGINS
        )
    )
    value_totals = (
        cells.select(inline(pairs), "tokens")
        .groupBy("margin", "value")
        .agg(F.sum("tokens").alias("supply"))
    )
    value_totals = materialize(
        value_totals.withColumn("weight", _target_weight(config)), "mix-values"
    )

    scale_factors, capped_count = dict.fromkeys(MARGINS, 0.0), None
    while True:
        requested_tokens = weight * _map_lookup(scale_factors, "margin")
        is_capped = (weight > 0) & (available_tokens <= requested_tokens)
        remaining_budget = config.token_share * F.sum(available_tokens) - F.sum(
            when(is_capped, available_tokens).otherwise(0)
        )
        scale_factor = try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        margin_stats = (
            value_totals.groupBy("margin")
            .agg(scale_factor.alias("level"), count_if(is_capped).alias("dry"))
            .collect()
        )
        if capped_count == (capped_count := sum(row.dry for row in margin_stats)):
            return value_totals.select(
                "margin",
                "value",
                least(available_tokens, requested_tokens).alias("target"),
            )
        scale_factors |= {
            row.margin: max(scale_factors[row.margin], row.level or 0.0)
            for row in margin_stats
        }


def _target_weight(config: MixConfig) -> Column:
    configured_weights = (
        when(col("margin") == margin, coalesce(_map_lookup(weights, "value"), lit(0.0)))
        for margin, weights in config.targets.items()
    )
    return coalesce(*configured_weights, F.pow("supply", config.flattening))


def _map_lookup(mapping: Mapping[str, float], key: str) -> Column:
    entries = (
        lit(item) for name, value in mapping.items() for item in (name, float(value))
    )
    return try_element_at(create_map(*entries), col(key))


def _join_on_value(cells: DataFrame, margin: str, lookup: DataFrame) -> DataFrame:
    return cells.join(lookup, col(margin).eqNullSafe(col("value"))).drop("value")


def _run_raking_iterations(cells: DataFrame, single_partition: bool) -> DataFrame:
    """Run one batch of raking iterations and set each cell's ``error`` to the largest relative error of its targets."""
    expected_tokens = expr("sum(tokens * least(weight, 1))")

    def add_margin_totals(cells: DataFrame, margin: str) -> DataFrame:
        if single_partition:
            return cells.withColumn(
                "drawn", expected_tokens.over(Window.partitionBy(margin))
            )
        cells = materialize(cells.drop("drawn"), "mix-cells")
        return _join_on_value(
            cells,
            margin,
            cells.groupBy(col(margin).alias("value")).agg(
                expected_tokens.alias("drawn")
            ),
        )

    def target_ratio_sql(margin: str) -> str:
        return f"coalesce(try_divide({margin}_target, drawn), 1)"

    # Coalescing to one partition lets the window functions run without a shuffle.
    cells = (cells.coalesce(1) if single_partition else cells).withColumn(
        "error", lit(0.0)
    )
    for margin in MARGINS[::-1] * _SWEEPS_PER_JOB:
        scaled_weight = expr(
            f"least(weight * {target_ratio_sql(margin)}, {_MAX_WEIGHT}D)"
        )
        cells = add_margin_totals(cells, margin).withColumn("weight", scaled_weight)
    for margin in MARGINS:
        cells = add_margin_totals(cells, margin).withColumn(
            "error", expr(f"greatest(error, abs({target_ratio_sql(margin)} - 1))")
        )
    return cells.drop("drawn")
