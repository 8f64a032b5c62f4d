"""Ordinary least squares regression of delay on speed, occupancy, a weekend indicator and time of day."""

import math
from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, get, lit

from tramline.functions.measures import varies
from tramline.functions.readings import has_valid_occupancy, has_valid_speed
from tramline.functions.timekeys import is_weekend
from tramline.operators.telemetry import filter_timed_observations

_RESULT_SCHEMA = (
    "term string, coefficient double, observations bigint, r_squared double"
)
# Singular values below this fraction of the largest are treated as numerical noise from collinear terms.
_RANK_CUTOFF = 1e-12


def fit_delay_regression(telemetry: DataFrame) -> DataFrame:
    """Return one row per term, with its coefficient in seconds of delay per unit and the model's ``r_squared``.

    The model is fitted from means and covariances computed in a single pass over the observations. If terms
    are collinear, the minimum-norm solution is returned.
    """
    terms = {
        "speed_kmh": col("speed_kmh"),
        "occupancy": col("occupancy"),
        "weekend": is_weekend(col("service_date")).cast("int"),
        "hour_sin": _encode_cyclic_hour(math.sin),
        "hour_cos": _encode_cyclic_hour(math.cos),
    }
    valid = filter_timed_observations(
        telemetry.where(has_valid_speed() & has_valid_occupancy()), "delay_seconds"
    )
    count, means, covariance = _compute_moments(
        valid.withColumns(terms), [*terms, "delay_seconds"]
    )
    if not count:
        return telemetry.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    delay_covariances = covariance[:-1, -1]
    delay_variance = covariance[-1, -1]
    slopes = np.linalg.lstsq(
        covariance[:-1, :-1], delay_covariances, rcond=_RANK_CUTOFF
    )[0]
    coefficients = {
        "intercept": means[-1] - slopes @ means[:-1],
        **dict(zip(terms, slopes)),
    }
    r_squared = (
        float(slopes @ delay_covariances / delay_variance) if delay_variance else None
    )
    rows = [
        (term, float(coefficient), count, r_squared)
        for term, coefficient in coefficients.items()
    ]
    return telemetry.sparkSession.createDataFrame(rows, _RESULT_SCHEMA)


def _encode_cyclic_hour(trig_func: Callable[[float], float]) -> Column:
    """Apply ``trig_func`` to the hour's angle in a 24-hour cycle, rounding to remove floating-point error."""
    values = [round(trig_func(math.tau * hour / 24), 14) for hour in range(24)]
    return get(lit(values), "service_hour")


def _compute_moments(
    df: DataFrame, columns: list[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, means, has_variance, covariances = df.agg(
        F.count("*"),
        array(*map(avg, columns)),
        array(*map(varies, columns)),
        array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    matrix = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, covariances):
        if has_variance[i] and has_variance[j]:
            matrix[i, j] = matrix[j, i] = value
    return count, np.array(means, dtype=float), matrix
