"""Stop-level service metrics. Observations have no stop ID, so each is matched to its nearest stop.

``stops`` has the schema returned by :func:`tramline.operators.snapshots.get_current_stops`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide, when

from tramline.functions.measures import (
    measures_from_totals,
    merge_totals,
    partial_aggregates,
)
from tramline.functions.readings import has_valid_position
from tramline.operators.gathering import sort_partitions_by_key
from tramline.operators.sequences import (
    find_session_starts,
    with_time_window_columns,
    seconds_since_previous,
)
from tramline.operators.snapshots import STOP_KEY
from tramline.operators.spatial import join_nearest_within_radius
from tramline.operators.telemetry import filter_located_observations

STOP_RADIUS_M = 100.0


def stop_punctuality(
    telemetry: DataFrame, stops: DataFrame, radius_m: float = STOP_RADIUS_M
) -> DataFrame:
    """Compute punctuality for every stop, assigning each observation to its nearest stop within the radius."""
    # Pre-aggregate by position on the map side, so a depot or stuck receiver is matched once and causes no skew.
    position_totals = (
        telemetry.where(has_valid_position())
        .groupBy("lat", "lon")
        .agg(*partial_aggregates())
    )
    stop_totals = (
        join_nearest_within_radius(position_totals, stops, radius_m, STOP_KEY)
        .groupBy(*STOP_KEY)
        .agg(*merge_totals())
    )
    stop_metrics = stop_totals.select(*STOP_KEY, *measures_from_totals())
    return stops.join(stop_metrics, list(STOP_KEY), "left").selectExpr(
        *STOP_KEY,
        "stop_name",
        "coalesce(total_observations, 0) AS observations",
        "avg_delay_seconds",
        "pct_on_time",
        "pct_severe_delay",
    )


def detect_stop_arrivals(
    telemetry: DataFrame,
    stops: DataFrame,
    radius_m: float = STOP_RADIUS_M,
    dwell_seconds: int = 600,
) -> DataFrame:
    """Return the times a route's vehicle is seen at a stop where it was not seen in the previous ``dwell_seconds``."""
    observations = filter_located_observations(telemetry, "vehicle_id", "route_id")
    reports = sort_partitions_by_key(
        observations.select("vehicle_id", "route_id", "timestamp", "lat", "lon"),
        "vehicle_id",
    )
    session_keys = ["route_id", *STOP_KEY, "vehicle_id"]
    # Deduplicate after the join: looking up duplicates is cheaper than shuffling all reports first.
    return find_session_starts(
        join_nearest_within_radius(reports, stops, radius_m, STOP_KEY),
        session_keys,
        dwell_seconds,
    )


def stop_headways(
    telemetry: DataFrame, stops: DataFrame, max_headway: int = 3600
) -> DataFrame:
    """Compute headways per route and stop, and the expected wait for a rider arriving at a random time.

    Gaps longer than ``max_headway`` are treated as service breaks and excluded.
    """
    route_stop_keys = ["route_id", *STOP_KEY]
    arrival_counts = (
        detect_stop_arrivals(telemetry, stops)
        .groupBy(*route_stop_keys, "timestamp")
        .count()
    )
    # Vehicles that arrive in the same second add headways of 0.
    headway_count = expr("count(gap) + sum(count - 1)")
    return (
        _with_gap(arrival_counts, route_stop_keys, max_headway)
        .groupBy(*route_stop_keys)
        .agg(
            headway_count.alias("headways"),
            try_divide(expr("coalesce(sum(gap), 0)"), headway_count).alias(
                "avg_headway_seconds"
            ),
            expr("coalesce(max(gap), 0) AS max_headway_seconds"),
            expr("try_divide(sum(gap * gap), 2 * sum(gap)) AS expected_wait_seconds"),
        )
        .where("headways > 0")
    )


def _with_gap(points: DataFrame, keys: list[str], max_gap: int) -> DataFrame:
    """Add ``gap``, the seconds since the key's previous point, or null if there is none within ``max_gap``."""
    gaps = with_time_window_columns(
        points,
        keys,
        lambda window: {"gap": seconds_since_previous(window)},
        before=max_gap,
    )
    return gaps.withColumn("gap", when(col("gap") <= max_gap, col("gap")))
