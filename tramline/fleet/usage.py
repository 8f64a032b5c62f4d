"""Fleet utilization metrics based on vehicle time and distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    timestamp_seconds,
)

from tramline.functions.delay import DEFAULT_DELAY_RULES
from tramline.functions.measures import sum_if
from tramline.functions.timekeys import DAY, HOUR, epoch_to_date, epoch_period_index
from tramline.operators.sequences import (
    MAX_REPORT_GAP_SECONDS,
    split_intervals_by_period,
    build_driven_legs,
    legs,
    deduplicate_vehicle_points,
)
from tramline.operators.telemetry import (
    filter_located_observations,
    filter_timed_observations,
)


def compute_time_weighted_performance(telemetry: DataFrame) -> DataFrame:
    """Compute hourly route measures, weighting each report by the time until the vehicle's next report."""
    value_columns = ("delay_seconds", "speed_kmh", "route_id")
    points = deduplicate_vehicle_points(
        filter_timed_observations(telemetry, "vehicle_id", *value_columns),
        *value_columns,
    )
    intervals = legs(points, value_columns).selectExpr(
        *(f"previous_{column} AS {column}" for column in value_columns),
        "timestamp - gap_seconds AS from_second",
        "timestamp AS until_second",
    )
    duration = col("until_second") - col("from_second")
    return (
        split_intervals_by_period(intervals, HOUR)
        .groupBy(
            "route_id", timestamp_seconds(col("period") * HOUR).alias("hour_start")
        )
        .agg(
            F.sum(duration).alias("vehicle_seconds"),
            (F.sum(duration * col("delay_seconds")) / F.sum(duration)).alias(
                "avg_delay_seconds"
            ),
            (F.sum(duration * col("speed_kmh")) / F.sum(duration)).alias(
                "avg_speed_kmh"
            ),
            (
                sum_if(DEFAULT_DELAY_RULES.is_on_time(), duration) / F.sum(duration)
            ).alias("pct_time_on_time"),
        )
    )


def compute_peak_fleet(
    telemetry: DataFrame, active_seconds: int = MAX_REPORT_GAP_SECONDS
) -> DataFrame:
    """Compute peak concurrent vehicles, the earliest peak time and total vehicle time per route and date.

    A vehicle counts as in service for ``active_seconds`` after each report. Interval starts and ends are
    pre-aggregated per second, so each window partition of the running sum has at most one row per second of the day.
    """
    # Reports in the same ``active_seconds`` bucket always overlap, so they merge into a single interval.
    time_bucket = epoch_period_index(col("timestamp"), active_seconds).alias("slot")
    by_bucket = filter_timed_observations(telemetry, "vehicle_id", "route_id").groupBy(
        "route_id", "vehicle_id", time_bucket
    )
    intervals = by_bucket.agg(
        F.min("timestamp").alias("from_second"),
        (F.max("timestamp") + active_seconds).alias("until_second"),
    )
    route_date_keys = ["route_id", "service_date"]
    previous_end = lag("until_second").over(
        Window.partitionBy(*route_date_keys, "vehicle_id").orderBy("slot")
    )
    deltas = (
        split_intervals_by_period(intervals, DAY)
        .withColumn("service_date", epoch_to_date(col("from_second")))
        .withColumn("from_second", greatest("from_second", previous_end))
        .selectExpr(
            *route_date_keys,
            "stack(2, from_second, 1, until_second, -1) AS (second, change)",
        )
        .groupBy(*route_date_keys, "second")
        .agg(F.sum("change").alias("change"))
    )
    sweep_window = Window.partitionBy(*route_date_keys).orderBy("second")
    active_counts = deltas.withColumns(
        {
            "vehicles": F.sum("change").over(sweep_window),
            "lasts": lead("second").over(sweep_window) - col("second"),
        }
    )
    return active_counts.groupBy(*route_date_keys).agg(
        F.max("vehicles").alias("peak_vehicles"),
        expr(
            "timestamp_seconds(max_by(second, struct(vehicles, -second))) AS peak_time"
        ),
        expr("sum(vehicles * lasts) AS vehicle_seconds"),
    )


def compute_daily_distance(telemetry: DataFrame) -> DataFrame:
    """Compute the distance driven per vehicle and day. GPS jumps are counted but excluded from the distance."""
    points = deduplicate_vehicle_points(
        filter_located_observations(telemetry, "vehicle_id"), "lat", "lon"
    )
    is_valid_leg = ~col("is_jump")
    return (
        build_driven_legs(points)
        .groupBy("vehicle_id", epoch_to_date(col("timestamp")).alias("service_date"))
        .agg(
            count_if(is_valid_leg).alias("legs"),
            count_if("is_jump").alias("jumps"),
            sum_if(is_valid_leg, "length_m").alias("distance_m"),
            sum_if(is_valid_leg, "gap_seconds").alias("elapsed_seconds"),
        )
    )
