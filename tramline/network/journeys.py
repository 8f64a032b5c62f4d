"""Sessionize vehicle positions into terminal-to-terminal journeys and group them into route variants.

A vehicle may report all day on one route, so reporting gaps and route changes are not enough to delimit
journeys. A journey also ends when the vehicle reverses direction or has a layover.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    degrees,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    radians,
    row_number,
    sequence,
    sin,
    struct,
    when,
)

from tramline.functions.geo import bearing, wrap_longitude
from tramline.functions.timekeys import HOUR, epoch_period_index
from tramline.operators.gathering import apply_per_key
from tramline.operators.sequences import (
    MAX_REPORT_GAP_SECONDS,
    build_driven_legs,
    earliest,
    latest,
    with_time_window_columns,
    sessionize,
    deduplicate_vehicle_points,
)
from tramline.operators.spatial import join_within_radius
from tramline.operators.telemetry import filter_located_observations
from tramline.session import shuffled
from tramline.sources.scratch import materialize, materialize_and_release_shuffle

VARIANT_KEY = ["route_id", "variant"]

# Shorter legs may just be GPS noise from a stationary vehicle.
MIN_MOVE_M = 40.0
# An observed dwell time longer than this counts as a layover.
LAYOVER_SECONDS = 75

# Cosine of the bearing change, about 135 degrees, beyond which a vehicle has reversed direction.
_REVERSAL_THRESHOLD = -0.7
# Journeys whose starts, ends and centroids are within this distance belong to the same variant.
_PLACE_RADIUS_M = 250.0
_ANCHORS = ("first", "last", "centre")
# A variant is minor if it has less than this fraction of the journeys of its route's most frequent variant.
_MAJOR_SHARE = 0.2


def build_route_legs(
    telemetry: DataFrame, then: Callable[[DataFrame], DataFrame] = lambda legs: legs
) -> DataFrame:
    """Build vehicle legs, excluding route changes and position jumps.

    ``then`` is an additional transformation of each vehicle's legs that reuses the same shuffle.
    """

    def build_legs(reports: DataFrame) -> DataFrame:
        legs = build_driven_legs(
            deduplicate_vehicle_points(reports, "route_id", "lat", "lon"), ["route_id"]
        )
        return then(
            legs.where("route_id = previous_route_id AND NOT is_jump").drop(
                "previous_route_id", "is_jump"
            )
        )

    observations = filter_located_observations(telemetry, "vehicle_id", "route_id")
    return apply_per_key(
        observations.select("vehicle_id", "timestamp", "route_id", "lat", "lon"),
        ["vehicle_id"],
        build_legs,
    )


def assign_journey_variants(telemetry: DataFrame, min_journeys: int = 2) -> DataFrame:
    """Return recurring journeys, each with its ``variant`` and that variant's number of ``journeys``.

    To exclude bad positions and truncated journeys, a pattern must occur ``min_journeys`` times, unless no pattern
    on its route does. Variants are numbered by rank: major variants by descending length, then minor ones.

    If most of a route's journeys do not recur, as on a loop without a terminal, they are kept as additional data
    for its first variant, with null ``journeys``.
    """
    journeys = materialize_and_release_shuffle(
        build_route_legs(telemetry, then=_aggregate_journeys), "journeys"
    )
    places = materialize(_map_cells_to_places(journeys), "places")
    for anchor in _ANCHORS:
        anchor_places = places.where(col("anchor") == anchor).selectExpr(
            "route_id", f"cell AS {anchor}", "place"
        )
        journeys = journeys.join(shuffled(anchor_places), ["route_id", anchor])
        journeys = journeys.drop(anchor).withColumnRenamed("place", anchor)

    pattern_key = ["route_id", *_ANCHORS]
    by_route = Window.partitionBy("route_id")
    major_length = when(col("journeys") >= _MAJOR_SHARE * col("most"), col("mean_m"))
    rank_window = by_route.orderBy(
        desc("recurs"), major_length.desc(), desc("journeys"), *_ANCHORS
    )
    variants = (
        journeys.groupBy(*pattern_key)
        .agg(count("*").alias("journeys"), F.round(avg("length_m")).alias("mean_m"))
        .withColumn("most", F.max("journeys").over(by_route))
        .withColumn("recurs", col("journeys") >= least("most", lit(min_journeys)))
        .withColumn("rank", row_number().over(rank_window))
        .withColumn(
            "is_irregular",
            expr("sum(if(recurs, journeys, -journeys))").over(by_route) < 0,
        )
        .where("recurs OR is_irregular")
        .selectExpr(
            *pattern_key,
            "if(recurs, journeys, NULL) AS journeys",
            "if(recurs, rank, 1) AS variant",
        )
    )
    return materialize_and_release_shuffle(
        journeys.join(shuffled(variants), pattern_key).drop(*_ANCHORS), "journeys"
    )


def get_journey_legs(
    journeys: DataFrame, legs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each journey's legs, including stationary ones, with its ``variant``, bounds and ``extra_columns``."""
    bounds = ("start_second", "end_second")
    hours = sequence(*(epoch_period_index(col(bound), HOUR) for bound in bounds))
    spans = shuffled(
        journeys.select(
            "vehicle_id",
            "variant",
            *bounds,
            *extra_columns,
            explode(hours).alias("hour"),
        )
    )
    joined = legs.withColumn("hour", epoch_period_index(col("timestamp"), HOUR)).join(
        spans, ["vehicle_id", "hour"]
    )
    return joined.where("timestamp BETWEEN start_second AND end_second").drop("hour")


def _aggregate_journeys(legs: DataFrame) -> DataFrame:
    """Sessionize legs into journeys, each with its length, longest leg and the grid cells of its anchors."""
    max_gap = MAX_REPORT_GAP_SECONDS + LAYOVER_SECONDS

    def flag_starts(window: WindowSpec) -> dict[str, Column]:
        dwell_seconds = (
            col("timestamp") - col("gap_seconds") - lag("timestamp").over(window)
        )
        is_reversal = (
            cos(col("bearing") - lag("bearing").over(window)) < _REVERSAL_THRESHOLD
        )
        return {"sets_out": (dwell_seconds > LAYOVER_SECONDS) | is_reversal}

    legs = legs.withColumn(
        "bearing", bearing("previous_lat", "previous_lon", "lat", "lon")
    )
    moves = with_time_window_columns(
        legs.where(col("length_m") >= MIN_MOVE_M),
        ["vehicle_id"],
        flag_starts,
        before=max_gap,
    )
    lon = radians(col("lon") + wrap_longitude(col("previous_lon") - col("lon")) / 2)
    moments = {
        "north": (col("lat") + col("previous_lat")) / 2,
        "sine": sin(lon),
        "cosine": cos(lon),
    }
    leg_metrics = moves.withColumns(
        {
            "longest_leg_m": col("length_m"),
            "first": _grid_cell(col("previous_lat"), col("previous_lon")),
            "last": _grid_cell(col("lat"), col("lon")),
            **{name: value * col("length_m") for name, value in moments.items()},
        }
    )
    aggregations = {"longest_leg_m": F.max, "first": earliest, "last": latest}
    aggregations |= dict.fromkeys(["length_m", *moments], F.sum)
    centroid = _grid_cell(
        col("north") / col("length_m"), degrees(atan2("sine", "cosine"))
    )
    journeys = sessionize(
        leg_metrics,
        ["vehicle_id"],
        max_gap,
        aggregations,
        ["route_id"],
        opens="sets_out",
    )
    return journeys.withColumn("centre", centroid).drop(*moments)


def _grid_cell(lat: Column, lon: Column) -> Column:
    """Snap a position to a grid of about 100 m."""
    return struct(F.round(lat, 3).alias("lat"), F.round(lon, 3).alias("lon"))


def _map_cells_to_places(journeys: DataFrame) -> DataFrame:
    """Map each ``cell`` to its ``place``: the most frequent nearby cell for the same route and ``anchor``."""
    anchors = journeys.unpivot("route_id", list(_ANCHORS), "anchor", "cell")
    cells = anchors.groupBy("route_id", "anchor", "cell").count()
    candidates = cells.selectExpr(
        "route_id",
        "anchor",
        "cell.lat AS other_lat",
        "cell.lon AS other_lon",
        "struct(count, cell) AS use",
    )
    nearby = join_within_radius(
        cells.select("*", "cell.*"), candidates, _PLACE_RADIUS_M, ["route_id", "anchor"]
    )
    return nearby.groupBy("route_id", "anchor", "cell").agg(
        F.max("use")["cell"].alias("place")
    )
