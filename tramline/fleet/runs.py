"""Sessionization of vehicle telemetry into runs and standstills.

Telemetry has no trip ID, so a *run* serves as a proxy: a vehicle's contiguous sequence of reports on one route.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, try_divide

from tramline.functions.delay import DEFAULT_DELAY_RULES
from tramline.operators.sequences import (
    MAX_REPORT_GAP_SECONDS,
    Combiners,
    earliest,
    latest,
    legs,
    span_times,
    sessionize,
    deduplicate_vehicle_points,
)
from tramline.operators.telemetry import filter_timed_observations

_DELAY_AGGREGATORS = {
    "first_delay": earliest,
    "last_delay": latest,
    "max_delay": F.max,
    "delay_sum": F.sum,
}


def sessionize_delays(
    points: DataFrame, group_col: str, extra_aggregators: Combiners | None = None
) -> DataFrame:
    """Sessionize each vehicle's points and aggregate delays, splitting on report gaps and ``group_col`` changes."""
    initial_values = {
        "points": lit(1),
        **dict.fromkeys(_DELAY_AGGREGATORS, col("delay_seconds")),
    }
    aggregators = {"points": F.sum, **_DELAY_AGGREGATORS, **(extra_aggregators or {})}
    return sessionize(
        points.withColumns(initial_values),
        ["vehicle_id"],
        MAX_REPORT_GAP_SECONDS,
        aggregators,
        [group_col],
    )


def vehicle_runs(telemetry: DataFrame) -> DataFrame:
    """Return one row per run with its first, last, maximum and mean delay."""
    return sessionize_delays(_route_points(telemetry), "route_id").select(
        "vehicle_id",
        *span_times(),
        "route_id",
        "points",
        "first_delay",
        "last_delay",
        "max_delay",
        expr("delay_sum / points AS avg_delay_seconds"),
    )


def compute_delay_propagation(
    telemetry: DataFrame, max_layover_seconds: int = 1800
) -> DataFrame:
    """Compute how often a vehicle that ended one run late also started its next run late, per route.

    A turnaround is a pair of consecutive points from different runs, so no sessionization is needed.
    """
    pairs_df = legs(
        _route_points(telemetry),
        ["route_id", "delay_seconds"],
        max_gap=max_layover_seconds,
    )
    exceeds_max_gap = col("gap_seconds") > MAX_REPORT_GAP_SECONDS
    arrived_late = ~DEFAULT_DELAY_RULES.is_on_time("previous_delay_seconds")
    return (
        pairs_df.where(exceeds_max_gap | (col("route_id") != col("previous_route_id")))
        .groupBy("route_id")
        .agg(
            count("*").alias("turnarounds"),
            avg("gap_seconds").alias("avg_layover_seconds"),
            count_if(arrived_late).alias("arrived_late"),
            count_if(arrived_late & ~DEFAULT_DELAY_RULES.is_on_time()).alias(
                "stayed_late"
            ),
        )
        .withColumn("carry_over_share", try_divide("stayed_late", "arrived_late"))
    )


def detect_standstills(telemetry: DataFrame, min_seconds: int = 180) -> DataFrame:
    """Return intervals in which a vehicle's speed was 0 for at least ``min_seconds``, with the delay gained."""
    observations_df = filter_timed_observations(telemetry, "vehicle_id", "speed_kmh")
    points_df = deduplicate_vehicle_points(
        observations_df, "speed_kmh", "delay_seconds"
    )
    duration = col("end_second") - col("start_second")
    return (
        sessionize_delays(
            points_df.withColumn("standing", col("speed_kmh") == 0), "standing"
        )
        .where(col("standing") & (duration >= min_seconds))
        .select(
            "vehicle_id",
            *span_times(),
            duration.alias("duration_seconds"),
            "points",
            expr("bigint(last_delay) - first_delay AS delay_gained_seconds"),
        )
    )


def _route_points(telemetry: DataFrame) -> DataFrame:
    observations_df = filter_timed_observations(
        telemetry, "vehicle_id", "route_id", "delay_seconds"
    )
    return deduplicate_vehicle_points(observations_df, "delay_seconds", "route_id")
