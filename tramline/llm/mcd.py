"""Minimum covariance determinant (MCD) estimation for many strata at once, without sampling.

The estimate is the mean and covariance of the half of a stratum whose covariance has the smallest determinant.
It is approximated with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the half closest to
the current estimate, then refit. Every covariance is regularised by adding the identity matrix (Boudt et al., 2020),
so a mostly constant feature or a large group of duplicates cannot make it singular. Features must therefore be
scaled so that one unit is the smallest meaningful difference.

Each step is a single aggregation. It sums the points' moments in distance bins (shells), which are narrowest around
the previous step's cutoff, then accumulates shells until they cover half of the stratum. A task therefore sees only
a few dozen aggregates per stratum, regardless of the stratum's size.
"""

import logging
import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    rint,
    struct,
)

from tramline.llm.corpus import broadcast_if_small
from tramline.session import register_pickle_by_value
from tramline.sources.scratch import materialize, materialize_with_count

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

# Support fraction of the raw estimate, and the fraction of normally distributed points retained by reweighting.
_SUPPORT, _REWEIGHTED_SHARE = 0.5, 0.975
# Stop iterating once no model's log-determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.02
_MODELS_PER_TASK = 5_000
_MODEL_SCHEMA = "stratum bigint, start int, centre array<double>, whitening array<double>, cut double, log_det double"


def fit_mcd(
    points: DataFrame, dimensions: int, min_points: int, max_steps: int = 50
) -> DataFrame:
    """Return ``stratum`` and the fitted ``centre`` and ``whitening`` for strata with at least ``min_points`` points.

    ``points`` must have a bigint ``stratum`` and an array ``x`` of finite doubles, and is scanned once per step.
    Fits are initialised from both the median and the mean, and the one with the lower determinant is kept.
    The result is materialised for joining, with a broadcast hint if it is small enough.
    """
    models, num_models = materialize_with_count(
        _initialize_models(points, dimensions, min_points), "mcd"
    )

    def maybe_broadcast(models: DataFrame) -> DataFrame:
        return broadcast_if_small(
            models, num_models, row_bytes=8 * (dimensions + 3) ** 2
        )

    def refit(
        models: DataFrame, max_d2: float, support_fraction: float, coverage: float
    ) -> DataFrame:
        distances = points.join(maybe_broadcast(models), "stratum").withColumn(
            "d2", squared_mahalanobis_distance(dimensions)
        )
        shells = _aggregate_shell_moments(
            distances.where(col("d2") <= max_d2), dimensions
        )
        by_model = shells.repartition(
            num_models // _MODELS_PER_TASK + 1, "stratum", "start"
        ).groupBy("stratum", "start")
        scale = _consistency_factor(coverage, dimensions)
        return by_model.applyInArrow(
            lambda rows: _estimate_model(rows, dimensions, support_fraction, scale),
            f"{_MODEL_SCHEMA}, gain double",
        )

    for _ in range(max_steps):
        updated_models = refit(models, math.inf, _SUPPORT, _SUPPORT)
        models, num_unconverged = materialize_with_count(
            updated_models, "mcd", col("gain") > _CONVERGENCE_TOLERANCE
        )
        if not num_unconverged:
            break
    else:
        log.warning("some estimates were still improving after %d steps", max_steps)

    best_models = models.groupBy("stratum").agg(
        min_by(struct("*"), struct("log_det", "start")).alias("best")
    )
    reweighted = refit(
        best_models.select("best.*"),
        chi2_quantile(_REWEIGHTED_SHARE, dimensions),
        1,
        _REWEIGHTED_SHARE,
    )
    return maybe_broadcast(
        materialize(reweighted.select("stratum", "centre", "whitening"), "mcd")
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x``; ``whitening`` is the row-major inverse Cholesky factor."""
    row_exprs = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * (x[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return expr(" + ".join(f"pow({row_expr}, 2)" for row_expr in row_exprs))


def chi2_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi2_cdf(middle, dof) < probability else (low, middle)
        )
    return high


def _chi2_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(40 + int(value)))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _consistency_factor(coverage: float, dimensions: int) -> float:
    """Return the covariance correction for a normal distribution trimmed to its central ``coverage`` fraction."""
    return coverage / _chi2_cdf(chi2_quantile(coverage, dimensions), dimensions + 2)


def _initialize_models(
    points: DataFrame, dimensions: int, min_points: int
) -> DataFrame:
    features = [col("x")[i] for i in range(dimensions)]
    median = array(
        *(percentile_approx(rint(feature), 0.5, 1000) for feature in features)
    )
    strata = points.groupBy("stratum").agg(
        count("*").alias("points"),
        array(median, array(*map(avg, features))).alias("centres"),
    )
    return strata.where(col("points") >= min_points).select(
        "stratum",
        posexplode("centres").alias("start", "centre"),
        lit(np.eye(dimensions).ravel().tolist()).alias("whitening"),
        lit(1.0).alias("cut"),
        lit(math.inf).alias("log_det"),
    )


def _aggregate_shell_moments(distances: DataFrame, dimensions: int) -> DataFrame:
    """Sum the outer products of (1, x) with itself per model and shell, keeping only the upper triangle."""
    factors = ["1D", *(f"x[{i}]" for i in range(dimensions))]
    moments = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )
    shell = expr("floor(3 * asinh(50 * ln((d2 + 1e-9) / (cut + 1e-9))))").alias("shell")
    return distances.groupBy("stratum", "start", shell).agg(
        expr(f"array({moments})").alias("moments"),
        F.max("d2").alias("d2"),
        F.max("log_det").alias("log_det"),
    )


def _estimate_model(
    shells: pa.Table, dimensions: int, support_fraction: float, scale: float
) -> pa.Table:
    """Fit a model to the closest ``support_fraction`` of a stratum. The shell at the cutoff gets a partial weight."""
    shells = shells.sort_by("shell")
    moments = np.array(shells["moments"].to_pylist())
    sizes = moments[:, 0]
    support_size = min(
        sizes.sum(), math.ceil(support_fraction * (sizes.sum() + dimensions + 1))
    )
    shell_weights = np.clip((support_size - sizes.cumsum() + sizes) / sizes, 0, 1)

    second_moments = np.zeros((dimensions + 1, dimensions + 1))
    second_moments[np.triu_indices(dimensions + 1)] = (
        shell_weights @ moments / support_size
    )
    second_moments += np.triu(second_moments, 1).T
    centre = second_moments[0, 1:]
    cholesky_factor = np.linalg.cholesky(
        scale * (second_moments[1:, 1:] - np.outer(centre, centre)) + np.eye(dimensions)
    )
    log_det = 2 * np.log(cholesky_factor.diagonal()).sum()

    cutoff_shell = shells.slice(np.count_nonzero(shell_weights) - 1, 1)
    return pa.table(
        {
            "stratum": cutoff_shell["stratum"],
            "start": cutoff_shell["start"],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "cut": cutoff_shell["d2"],
            "log_det": [log_det],
            "gain": [cutoff_shell["log_det"][0].as_py() - log_det],
        }
    )
