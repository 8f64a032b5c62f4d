"""Peer comparisons between vehicles on the same route: relative delay and bunching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, min_by

from tramline.functions.measures import sum_if
from tramline.functions.timekeys import (
    HOUR,
    MINUTE,
    epoch_period_index,
    period_start,
    service_date,
)
from tramline.operators.ranking import select_max_per_key
from tramline.operators.spatial import CUBE_KEY, huddle, join_within_radius
from tramline.operators.telemetry import (
    filter_located_observations,
    filter_timed_observations,
)
from tramline.sources.scratch import materialize


def compare_vehicle_delay_to_peers(
    telemetry: DataFrame, margin_seconds: int = 60
) -> DataFrame:
    """Compare each vehicle's delay with that of the other vehicles on the same route in the same hour.

    The leave-one-out peer mean subtracts the vehicle's totals from the route-hour totals, avoiding a pairwise
    self-join. The input is scanned once into a histogram that collapses duplicate rows into counts.
    """
    observations_df = filter_timed_observations(
        telemetry, "vehicle_id", "route_id", "delay_seconds"
    )
    route_hour_key = ["route_id", "hour_start"]
    histogram_df = materialize(
        observations_df.groupBy(*route_hour_key, "vehicle_id", "delay_seconds").count(),
        "delays",
    )
    vehicle_totals_df = histogram_df.groupBy(*route_hour_key, "vehicle_id").agg(
        F.sum("count").alias("own_rows"), expr("sum(delay_seconds * count) AS own_sum")
    )
    route_totals_df = vehicle_totals_df.groupBy(*route_hour_key).agg(
        F.sum("own_rows").alias("all_rows"), F.sum("own_sum").alias("all_sum")
    )
    peer_delays_df = (
        vehicle_totals_df.join(route_totals_df, route_hour_key)
        .where("all_rows > own_rows")
        .selectExpr(
            *route_hour_key,
            "vehicle_id",
            "(all_sum - own_sum) / (all_rows - own_rows) AS peer_delay"
        )
    )
    is_behind_peers = col("delay_seconds") - col("peer_delay") > margin_seconds
    return (
        histogram_df.join(peer_delays_df, [*route_hour_key, "vehicle_id"])
        .groupBy("vehicle_id")
        .agg(
            F.sum("count").alias("compared_observations"),
            count_distinct(service_date(col("hour_start"))).alias("compared_days"),
            expr("sum(delay_seconds * count) / sum(count) AS avg_delay_seconds"),
            expr("sum(peer_delay * count) / sum(count) AS avg_peer_delay_seconds"),
            (sum_if(is_behind_peers, "count") / F.sum("count")).alias(
                "pct_behind_peers"
            ),
        )
    )


def compute_bunching(telemetry: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Count vehicle-minutes with another vehicle of the same route within ``radius_m``, per route and hour.

    Vehicles in the same small grid cell (``huddle``) are always bunched, so the neighbour search uses one
    representative per cell. Few cells fit within the radius of any point, so the cost stays linear even at a
    hotspot such as a full depot.
    """
    observations_df = filter_located_observations(telemetry, "vehicle_id", "route_id")
    route_minute_key = ["route_id", "minute"]
    points_df = select_max_per_key(
        observations_df.withColumn(
            "minute", epoch_period_index(col("timestamp"), MINUTE)
        ),
        [*route_minute_key, "vehicle_id"],
        ["timestamp", "lat", "lon"],
    )
    cells_df = points_df.groupBy(
        *route_minute_key, huddle(radius_m).alias("huddle")
    ).agg(
        count("*").alias("size"),
        min_by("lon", "lat").alias("lon"),
        F.min("lat").alias("lat"),
    )
    candidates_df = points_df.selectExpr(
        *route_minute_key, "lat AS other_lat", "lon AS other_lon"
    )
    # Vehicles on a route are sparse, so a coarse join grid that replicates fewer rows is cheaper.
    neighbours_df = join_within_radius(
        cells_df.drop("huddle"),
        candidates_df,
        radius_m,
        route_minute_key,
        cube_m=10 * radius_m,
    )
    # Each representative also matches itself, so bunching requires more than one match.
    return (
        neighbours_df.groupBy(*route_minute_key, *CUBE_KEY, "lat", "lon", "size")
        .count()
        .groupBy(
            "route_id", period_start(col("minute") * MINUTE, HOUR).alias("hour_start")
        )
        .agg(
            F.sum("size").alias("vehicle_minutes"),
            sum_if(col("count") > 1, "size").alias("bunched_minutes"),
        )
        .withColumn("pct_bunched", col("bunched_minutes") / col("vehicle_minutes"))
    )
