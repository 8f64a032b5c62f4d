"""Predict the arrival times of active vehicles at their upcoming stops.

Historical data provides each route's paths (one per direction and branch), their stops, and the typical travel time
from the start of a path to every milestone, including dwell time at stops and traffic lights. A live vehicle is
map-matched to the paths along which it last moved. Its predicted arrival is the time of its last report plus the
difference between the cumulative travel times to the stop and to its position.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from tramline.functions.geo import distance_m
from tramline.functions.measures import sum_if
from tramline.network.journeys import MIN_MOVE_M, VARIANT_KEY
from tramline.network.shapes import (
    CORRIDOR_M,
    build_journeys_and_legs,
    build_route_paths,
    match_stops_to_paths,
)
from tramline.operators.nearest import join_nearest_by_key
from tramline.operators.ranking import select_max_per_key
from tramline.operators.sequences import (
    MAX_DRIVING_SPEED_KMH,
    MAX_REPORT_GAP_SECONDS,
    with_time_window_columns,
    deduplicate_vehicle_points,
)
from tramline.operators.snapshots import STOP_KEY
from tramline.operators.spatial import join_nearest_within_radius
from tramline.operators.telemetry import (
    filter_located_observations,
    filter_timed_observations,
)
from tramline.session import shuffled, repartition_evenly
from tramline.sources.scratch import materialize, materialize_and_release_shuffle

_VEHICLE_REFRESH_KEY = ["vehicle_id", "refresh"]


@dataclass(frozen=True)
class ArrivalModel:
    """Route ``paths`` and their ``stops``, both with cumulative travel times from the start of the path."""

    paths: DataFrame
    stops: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, stops: DataFrame) -> "ArrivalModel":
        journeys, legs = build_journeys_and_legs(history)
        timed_paths = materialize_and_release_shuffle(
            _with_travel_times(build_route_paths(journeys, legs), legs), "riding-times"
        )
        matched_stops = match_stops_to_paths(timed_paths, stops).join(
            shuffled(timed_paths), [*VARIANT_KEY, "milestone"]
        )
        route_stops = matched_stops.selectExpr(
            *VARIANT_KEY,
            *STOP_KEY,
            "stop_name",
            "milestone AS stop_milestone",
            "ride_seconds AS stop_seconds",
        )
        return cls(
            timed_paths, materialize_and_release_shuffle(route_stops, "route-stops")
        )

    def predict(
        self, telemetry: DataFrame, refresh_seconds: int = MAX_REPORT_GAP_SECONDS
    ) -> DataFrame:
        """Predict arrivals at upcoming stops as of each refresh, for every vehicle that reported since the last one.

        If a vehicle could still take several branches, ``likelihood`` is the fraction of their journeys that serve
        the stop. A vehicle without a prediction gets one row whose ``status`` gives the reason: NO_POSITION,
        NO_PATH (for its route), OFF_PATH or NO_STOP_AHEAD. Predictions use no report later than their ``as_of``,
        so they can be backtested.
        """
        refresh = ceil(col("timestamp") / refresh_seconds) * refresh_seconds
        reports = filter_timed_observations(telemetry, "vehicle_id").withColumn(
            "refresh", refresh
        )
        reports = reports.groupBy(*_VEHICLE_REFRESH_KEY).agg(
            F.max(struct("timestamp", "route_id")).alias("heard")
        )
        points = deduplicate_vehicle_points(
            filter_located_observations(telemetry, "vehicle_id", "route_id"),
            "route_id",
            "lat",
            "lon",
        )
        movements = with_time_window_columns(
            points,
            ["vehicle_id", "route_id"],
            _previous_position,
            before=MAX_REPORT_GAP_SECONDS,
        )
        sort_keys = ["timestamp", "route_id", "lat", "lon", "came_from"]
        latest_positions = materialize_and_release_shuffle(
            select_max_per_key(
                movements.withColumn("refresh", refresh),
                _VEHICLE_REFRESH_KEY,
                sort_keys,
            ),
            "positions",
        )
        matched_positions = materialize_and_release_shuffle(
            self._placed(latest_positions), "placed"
        )

        status = (
            when(isnotnull("wait"), "PREDICTED")
            .when(col("is_placed"), "NO_STOP_AHEAD")
            .when(isnull("has_path"), "NO_PATH")
            .when(isnull("lat"), "NO_POSITION")
            .otherwise("OFF_PATH")
        )
        return (
            reports.join(shuffled(latest_positions), _VEHICLE_REFRESH_KEY, "left")
            .withColumns(
                {
                    name: coalesce(name, f"heard.{name}")
                    for name in ("timestamp", "route_id")
                }
            )
            .join(
                shuffled(
                    matched_positions.selectExpr(
                        *_VEHICLE_REFRESH_KEY, "true AS is_placed"
                    ).distinct()
                ),
                _VEHICLE_REFRESH_KEY,
                "left",
            )
            .join(
                self.paths.selectExpr("route_id", "true AS has_path").distinct(),
                "route_id",
                "left",
            )
            # This join fans out to one row per stop, so do it last.
            .join(
                shuffled(self._waits(matched_positions)), _VEHICLE_REFRESH_KEY, "left"
            )
            .select(
                timestamp_seconds("refresh").alias("as_of"),
                "vehicle_id",
                "route_id",
                timestamp_seconds("timestamp").alias("reported_at"),
                status.alias("status"),
                *STOP_KEY,
                "stop_name",
                "likelihood",
                col("wait").alias("seconds_to_arrival"),
                timestamp_seconds(col("timestamp") + col("wait")).alias(
                    "predicted_arrival"
                ),
            )
        )

    def _placed(self, latest_positions: DataFrame) -> DataFrame:
        """Match each vehicle to the paths it moved forward along, falling back to those it is on with no known movement."""
        endpoints = latest_positions.selectExpr(
            *_VEHICLE_REFRESH_KEY,
            "route_id",
            "stack(2, true, lat, lon, false, came_from.lat, came_from.lon) AS (is_now, lat, lon)",
        )
        variants = self.paths.where("milestone = 0").select(*VARIANT_KEY, "journeys")
        candidates = endpoints.where("lat IS NOT NULL").join(
            shuffled(variants), "route_id"
        )
        return (
            join_nearest_within_radius(
                candidates,
                self.paths,
                CORRIDOR_M,
                labels=["milestone", "ride_seconds"],
                keys=VARIANT_KEY,
            )
            .groupBy(*_VEHICLE_REFRESH_KEY, *VARIANT_KEY, "journeys")
            .agg(
                expr("max(milestone) FILTER (WHERE is_now) AS milestone"),
                expr("max(ride_seconds) FILTER (WHERE is_now) AS ride_seconds"),
                expr("max(milestone) FILTER (WHERE NOT is_now) AS milestone_before"),
            )
            .where("milestone IS NOT NULL")
            .withColumn(
                "progress", expr("coalesce(sign(milestone - milestone_before), 0)")
            )
            .withColumn(
                "best",
                F.max("progress").over(Window.partitionBy(*_VEHICLE_REFRESH_KEY)),
            )
            .where("progress = best AND progress >= 0")
        )

    def _waits(self, matched_positions: DataFrame) -> DataFrame:
        # A vehicle within one milestone of a stop is treated as having arrived.
        upcoming_stops = matched_positions.join(
            shuffled(self.stops), VARIANT_KEY
        ).where("stop_milestone > milestone + 1")
        candidate_variants = upcoming_stops.select(
            *_VEHICLE_REFRESH_KEY, "variant", "journeys"
        ).distinct()
        totals = candidate_variants.groupBy(*_VEHICLE_REFRESH_KEY).agg(
            F.sum("journeys").alias("all_journeys")
        )
        by_stop = repartition_evenly(upcoming_stops, *_VEHICLE_REFRESH_KEY).groupBy(
            *_VEHICLE_REFRESH_KEY, *STOP_KEY, "stop_name"
        )
        wait_times = by_stop.agg(
            expr(
                "ceil(sum((stop_seconds - ride_seconds) * journeys) / sum(journeys)) AS wait"
            ),
            F.sum("journeys").alias("journeys"),
        )
        return wait_times.join(shuffled(totals), _VEHICLE_REFRESH_KEY).withColumn(
            "likelihood", expr("journeys / all_journeys")
        )


def _previous_position(window: WindowSpec) -> dict[str, Column]:
    """Find the latest recent position the vehicle plausibly moved from, or null if it has been stationary."""

    def is_plausible_move(point: Column) -> Column:
        max_distance_m = (
            (col("timestamp") - point.timestamp) * MAX_DRIVING_SPEED_KMH / 3.6
        )
        return distance_m(point.lat, point.lon, "lat", "lon").between(
            MIN_MOVE_M, max_distance_m
        )

    recent_points = collect_list(struct("timestamp", "lat", "lon")).over(
        window.rangeBetween(-MAX_REPORT_GAP_SECONDS, -1)
    )
    return {"came_from": array_max(F.filter(recent_points, is_plausible_move))}


def _with_travel_times(paths: DataFrame, legs: DataFrame) -> DataFrame:
    """Add cumulative travel times by distributing each leg's duration over the path segments it covers.

    A segment is identified by its end milestone. The first and last legs of a journey may include layover time,
    so they are used only for segments that no inner leg covers, capped at the time of the nearest segment that one
    does cover.
    """
    position_cols = ("previous_lat", "previous_lon", "lat", "lon")
    legs = legs.selectExpr(
        *VARIANT_KEY,
        *position_cols,
        "gap_seconds",
        "NOT (is_first OR is_last) AS is_inner",
    )
    leg_totals = (
        join_nearest_by_key(
            legs,
            paths,
            CORRIDOR_M,
            labels=["milestone"],
            keys=VARIANT_KEY,
            ends=["", "previous_"],
        )
        .withColumnsRenamed({"milestone": "far", "previous_milestone": "milestone"})
        # GPS noise can move a stationary vehicle back by one milestone.
        .where("far >= milestone - 1")
        .groupBy(*VARIANT_KEY, "is_inner", "far", expr("far - milestone AS stretches"))
        .agg(F.sum("gap_seconds").alias("seconds"), count("*").alias("legs"))
    )

    def mean_segment_seconds(condition: Column) -> Column:
        # A leg with no forward progress adds time to its segment but does not count as a traversal.
        seconds = sum_if(condition, expr("seconds / greatest(stretches, 1)"))
        return try_divide(seconds, sum_if(condition & (col("stretches") > 0), "legs"))

    segment_times = (
        # Repartition before the explode: rows per variant are bounded by its milestones and far fewer than afterwards.
        repartition_evenly(leg_totals, *VARIANT_KEY)
        .selectExpr(
            "*", "explode(sequence(far - greatest(stretches, 1) + 1, far)) AS milestone"
        )
        .groupBy(*VARIANT_KEY, "milestone")
        .agg(
            mean_segment_seconds(col("is_inner")).alias("inner_pace"),
            mean_segment_seconds(~col("is_inner")).alias("outer_pace"),
        )
    )
    forward, backward = (
        Window.partitionBy(*VARIANT_KEY).orderBy(direction("milestone"))
        for direction in (asc, desc)
    )
    nearest_inner_seconds = coalesce(
        *(
            last("inner_pace", ignorenulls=True).over(window)
            for window in (forward, backward)
        )
    )
    segment_seconds = coalesce(
        "inner_pace", least("outer_pace", nearest_inner_seconds), lit(0.0)
    )
    return (
        paths.join(shuffled(segment_times), [*VARIANT_KEY, "milestone"], "left")
        .withColumn("pace", when(col("milestone") > 0, segment_seconds).otherwise(0.0))
        .select(*paths.columns, F.sum("pace").over(forward).alias("ride_seconds"))
    )
