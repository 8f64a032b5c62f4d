"""Additive model of delay: the overall mean plus route, vehicle and hour-of-day effects.

The effects are estimated by backfitting: for each factor in turn, every level is set to the regularized mean of its
partial residuals. That update is linear in the other effects, so the observations are aggregated once into a sparse
level co-occurrence matrix, and every update multiplies it by the current effects in a single join. Neither the
matrix nor the effects have to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from tramline.functions.measures import sum_columns
from tramline.functions.timekeys import format_hour
from tramline.operators.telemetry import filter_timed_observations
from tramline.sources.scratch import materialize

# Maps each factor to the column containing its levels, in update order.
FACTORS = {"ROUTE": "route_id", "VEHICLE": "vehicle_id", "HOUR": "service_hour"}

# Materialize the effects after this many sweeps to truncate the query plan.
_SWEEPS_PER_CHECKPOINT = 2


def attribute_delay(
    telemetry: DataFrame, sweeps: int = 10, shrinkage: int = 10
) -> DataFrame:
    """Return one row per ``factor`` and ``level`` with its ``effect_seconds``, plus one for the overall MEAN.

    ``shrinkage`` acts as that many zero-effect pseudo-observations, regularizing rare levels towards 0.
    """
    cells = materialize(_aggregate_by_levels(telemetry), "cells")
    overall = cells.agg(
        expr("sum(rows) AS observations"), expr("sum(total) / sum(rows) AS mean")
    )
    levels = materialize(
        cells.selectExpr("explode(levels) AS level", "rows", "total")
        .groupBy("level")
        .agg(*sum_columns("rows", "total"))
        .withColumn(
            "excess", col("total") - col("rows") * overall.select("mean").scalar()
        )
        # Sort first so that the generated ids are deterministic across task retries.
        .sortWithinPartitions("level").withColumn(
            "number", monotonically_increasing_id()
        ),
        "levels",
    )
    terms = materialize(_build_update_terms(cells, levels, shrinkage), "terms")

    effects = levels.selectExpr("number", "0D AS effect")
    for sweep in range(1, sweeps + 1):
        for factor in FACTORS:
            effects = (
                effects.join(terms.where(col("updating") == factor), "number")
                .groupBy(col("target").alias("number"))
                .agg(expr("sum(constant + weight * effect) AS effect"))
            )
        if sweep % _SWEEPS_PER_CHECKPOINT == 0:
            effects = materialize(effects, "effects")

    fitted = effects.join(levels, "number").selectExpr(
        "level.factor",
        "level.name AS level",
        "rows AS observations",
        "effect AS effect_seconds",
    )
    return fitted.union(
        overall.selectExpr("'MEAN'", "'ALL'", "coalesce(observations, 0)", "mean")
    )


def _aggregate_by_levels(telemetry: DataFrame) -> DataFrame:
    """Compute the row count (``rows``) and ``total`` delay for each observed combination of three ``levels``."""
    levels = [
        expr(f"struct('{name}' AS factor, {column} AS name)")
        for name, column in FACTORS.items()
    ]
    return (
        filter_timed_observations(telemetry, "vehicle_id", "route_id", "delay_seconds")
        .groupBy(*FACTORS.values())
        .agg(count("*").alias("rows"), F.sum("delay_seconds").alias("total"))
        .withColumn("service_hour", format_hour(col("service_hour")))
        .select(array(*levels).alias("levels"), "rows", "total")
    )


def _build_update_terms(
    cells: DataFrame, levels: DataFrame, shrinkage: int
) -> DataFrame:
    """Build the sparse update matrix. When ``updating`` a factor, the new effect of level ``target`` is the sum of
    ``constant + weight * effect`` over its terms, where ``effect`` is the current effect of level ``number``.
    """
    # A level's effect is replaced when its own factor is updated, and carried over otherwise.
    diagonal_terms = levels.withColumn(
        "updating", explode(lit(list(FACTORS)))
    ).selectExpr(
        "updating",
        "number AS target",
        "number",
        f"if(updating = level.factor, excess / (rows + {shrinkage}), 0) AS constant",
        "if(updating = level.factor, 0D, 1D) AS weight",
    )
    cross_terms = (
        cells.withColumn("updated", explode("levels"))
        .withColumn("level", explode("levels"))
        .where("updated.factor != level.factor")
        .groupBy("updated", "level")
        .agg(F.sum("rows").alias("shared"))
        .join(levels.select("level", "number"), "level")
        .join(
            levels.selectExpr("level AS updated", "number AS target", "rows"), "updated"
        )
        .selectExpr(
            "updated.factor",
            "target",
            "number",
            "0D",
            f"-shared / (rows + {shrinkage})",
        )
    )
    return diagonal_terms.union(cross_terms).sortWithinPartitions("updating")
