"""Scheduled versus actual running times between consecutive timing points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lead,
    row_number,
    sequence,
    struct,
    unix_seconds,
)

from tramline.fleet.trips import match_runs_to_trips
from tramline.functions.timekeys import HOUR, epoch_period_index
from tramline.network.stops import STOP_RADIUS_M
from tramline.operators.gathering import sort_partitions_by_key
from tramline.operators.ranking import exact_percentiles
from tramline.operators.snapshots import STOP_KEY
from tramline.operators.spatial import join_within_radius
from tramline.operators.telemetry import filter_located_observations
from tramline.schedule.timetable import DATED_TRIP_KEY
from tramline.session import shuffled
from tramline.sources.scratch import materialize

_SEGMENT_KEY = ["feed_id", "route_id", "from_stop_id", "to_stop_id"]
_RUN_KEY = ["vehicle_id", "start_time"]
_CALL_COLUMNS = ["feed_id", "route_id", "stop_id", "place", "departure_seconds"]


def compute_running_times(
    telemetry: DataFrame,
    timetable: DataFrame,
    stops: DataFrame,
    radius_m: float = STOP_RADIUS_M,
    overrun_seconds: int = 60,
) -> DataFrame:
    """Compute the mean scheduled time and exact percentiles of actual time per route and pair of consecutive stops.

    A run passes a stop when its vehicle first comes within ``radius_m`` of it. A traversal requires both stops
    to be passed in order and a positive scheduled time. ``pct_overrun`` is the fraction of traversals that
    exceed the scheduled time by more than ``overrun_seconds``.
    """
    by_run = Window.partitionBy(*_RUN_KEY).orderBy("place")
    traversals = (
        _compute_passing_times(telemetry, timetable, stops, radius_m)
        .withColumn(
            "next",
            lead(struct("stop_id", "place", "departure_seconds", "passed")).over(
                by_run
            ),
        )
        .where("next.place = place + 1")
        .selectExpr(
            "feed_id",
            "route_id",
            "stop_id AS from_stop_id",
            "next.stop_id AS to_stop_id",
            "next.departure_seconds - departure_seconds AS scheduled",
            "next.passed - passed AS taken",
        )
        .where("scheduled > 0 AND taken > 0")
    )
    traversals = shuffled(materialize(traversals, "traversals"))
    stats = traversals.groupBy(*_SEGMENT_KEY).agg(
        count("*").alias("traversals"),
        avg("scheduled").alias("avg_scheduled_seconds"),
        avg((col("taken") - col("scheduled") > overrun_seconds).cast("int")).alias(
            "pct_overrun"
        ),
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    return stats.join(
        exact_percentiles(traversals, _SEGMENT_KEY, "taken", percentiles), _SEGMENT_KEY
    ).select(
        *_SEGMENT_KEY,
        "traversals",
        "avg_scheduled_seconds",
        *percentiles,
        "pct_overrun"
    )


def _compute_passing_times(
    telemetry: DataFrame, timetable: DataFrame, stops: DataFrame, radius_m: float
) -> DataFrame:
    """Return the epoch second at which each run ``passed`` each stop; ``place`` is the stop's position in the trip."""
    stop_index = row_number().over(
        Window.partitionBy(*DATED_TRIP_KEY).orderBy("stop_sequence")
    )
    start = unix_seconds("start_time")
    end = unix_seconds("end_time")
    run_stops = (
        match_runs_to_trips(telemetry, timetable)
        .select(*_RUN_KEY, "end_time", *DATED_TRIP_KEY)
        .join(shuffled(timetable.withColumn("place", stop_index)), DATED_TRIP_KEY)
        .join(
            shuffled(
                stops.selectExpr(*STOP_KEY, "lat AS other_lat", "lon AS other_lon")
            ),
            list(STOP_KEY),
        )
        .select(*_RUN_KEY, "end_time", *_CALL_COLUMNS, "other_lat", "other_lon")
        .withColumn(
            "hour",
            explode(
                sequence(epoch_period_index(start, HOUR), epoch_period_index(end, HOUR))
            ),
        )
    )
    # Skip deduplication: duplicates cannot change the earliest passing time, and dropping them would cost a shuffle.
    positions = filter_located_observations(telemetry, "vehicle_id").select(
        "vehicle_id", "timestamp", "lat", "lon"
    )
    positions = sort_partitions_by_key(positions, "vehicle_id").withColumn(
        "hour", epoch_period_index(col("timestamp"), HOUR)
    )
    # A vehicle has few scheduled stops per hour, so large spatial buckets with less row replication are cheaper.
    nearby = join_within_radius(
        positions,
        shuffled(run_stops),
        radius_m,
        ["vehicle_id", "hour"],
        cube_m=20 * radius_m,
    )
    during_run = nearby.where(col("timestamp").between(start, end))
    return during_run.groupBy(*_RUN_KEY, *_CALL_COLUMNS).agg(
        F.min("timestamp").alias("passed")
    )
