"""Aggregate expressions for performance measures over groups of observations.

Means ignore nulls while percentages use all rows, so final measures cannot be averaged to a coarser grain.
Multi-stage rollups carry additive partial aggregates (*totals*) and divide in the last step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules

READING_COLUMNS = ("delay_seconds", "speed_kmh", "occupancy")

# Maps each measure to its (numerator, denominator) totals.
_RATIOS = {
    **{
        f"avg_{reading}": (f"{reading}_sum", f"{reading}_count")
        for reading in READING_COLUMNS
    },
    "pct_on_time": ("on_time_count", "total_observations"),
    "pct_severe_delay": ("severe_count", "total_observations"),
}
MEASURES = tuple(_RATIOS)
TOTALS = tuple(dict.fromkeys(total for ratio in _RATIOS.values() for total in ratio))


def measure_aggregates(rules: DelayRules = DEFAULT_DELAY_RULES) -> list[Column]:
    """Return aggregates that compute ``total_observations`` and the five measures directly from observations."""
    totals = _total_aggregates(rules)
    ratios = [
        try_divide(totals[numerator], totals[denominator]).alias(name)
        for name, (numerator, denominator) in _RATIOS.items()
    ]
    return [totals["total_observations"].alias("total_observations"), *ratios]


def partial_aggregates(rules: DelayRules = DEFAULT_DELAY_RULES) -> list[Column]:
    """Return aggregates that compute totals from observations. Spark prunes any that are unused."""
    return [
        aggregate.alias(name) for name, aggregate in _total_aggregates(rules).items()
    ]


def merge_totals() -> list[Column]:
    """Return aggregates that roll totals up to a coarser grain."""
    return sum_columns(*TOTALS)


def measures_from_totals() -> list[Column]:
    """Return projections that derive ``total_observations`` and the five measures from totals."""
    return [col("total_observations"), *(measure_of_totals(name) for name in MEASURES)]


def measure_of_totals(name: str) -> Column:
    """Compute one measure from its totals, or null if the denominator is zero."""
    return try_divide(*_RATIOS[name]).alias(name)


def get_required_totals(*names: str) -> list[str]:
    """Return the names of the totals needed to compute the given measures."""
    return list(dict.fromkeys(total for name in names for total in _RATIOS[name]))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))


def varies(column: str) -> Column:
    """Return true if the column has more than one distinct value in the group.

    Compares min and max because a constant's variance can be slightly nonzero when merged across tasks.
    """
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant."""
    return when(
        varies(x) & varies(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def _total_aggregates(rules: DelayRules) -> dict[str, Column]:
    return {
        "total_observations": count("*"),
        **{f"{reading}_sum": F.sum(reading) for reading in READING_COLUMNS},
        **{f"{reading}_count": count(reading) for reading in READING_COLUMNS},
        "on_time_count": count_if(rules.is_on_time()),
        "severe_count": count_if(rules.is_severe()),
    }
