"""Validity checks for telemetry readings. Range checks return null for missing values, so filters drop those rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, least, lit

# Upper bounds for valid speedometer and passenger counter readings. Both lower bounds are 0.
MAX_SPEED_KMH = 80
MAX_OCCUPANCY = 50


def has_values(*columns: str) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns) or "true")


def has_valid_speed() -> Column:
    return col("speed_kmh").between(0, MAX_SPEED_KMH)


def has_valid_occupancy() -> Column:
    return col("occupancy").between(0, MAX_OCCUPANCY)


def has_valid_position() -> Column:
    """Return true if ``lat`` and ``lon`` are in range and not the (0, 0) sent by a receiver without a GPS fix."""
    return expr(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat != 0 OR lon != 0)"
    )


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to an inclusive range."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
