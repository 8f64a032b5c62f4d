"""Route paths and stop sequences, reconstructed from vehicle positions.

A route has one path per direction and branch. A representative journey of each variant provides a draft path. The
draft cuts corners between reports, so it is refined by averaging the nearest positions from all the variant's
journeys. A variant already covered by others on its route, such as a short turn, adds no path.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    coalesce,
    col,
    cos,
    count_if,
    degrees,
    dense_rank,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    lag,
    lead,
    lit,
    min_by,
    percentile_approx,
    radians,
    row_number,
    sin,
    struct,
    when,
)

from tramline.functions.geo import bearing, distance_m, wrap_longitude
from tramline.network.journeys import (
    VARIANT_KEY,
    assign_journey_variants,
    get_journey_legs,
    build_route_legs,
)
from tramline.operators.ranking import select_max_per_key
from tramline.operators.snapshots import STOP_KEY
from tramline.operators.spatial import join_within_radius, join_nearest_within_radius
from tramline.session import shuffled, repartition_evenly
from tramline.sources.scratch import materialize_and_release_shuffle

# A path is a sequence of numbered points (milestones) at this spacing.
MILESTONE_SPACING_M = 30.0
# A vehicle further than this from the path is off its route.
CORRIDOR_M = 120.0
# A stop further than this from the path is not matched to it.
MAX_STOP_OFFSET_M = 40.0

# Positions are aggregated on a grid of about 11 m before they are matched.
_POSITION_DECIMALS = 4
# The first pass uses a wide radius to recover the corners cut by the draft, and the second refines them.
_SMOOTHING_RADII_M = (3 * CORRIDOR_M, CORRIDOR_M)
# A variant gets its own path if at least this many of its points are not covered by lower-numbered variants.
_MIN_NEW_POINTS = 3


def build_journeys_and_legs(telemetry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build and materialize the journeys of each variant and their legs.

    ``is_first`` and ``is_last`` flag the first and last leg of a journey. ``draft_second`` holds the timestamp
    for legs of the variant's draft journey and is null for all others.
    """
    journeys = assign_journey_variants(telemetry)
    # Recomputing the legs uses less disk space than materializing them.
    legs = get_journey_legs(
        _flag_draft_journeys(journeys), build_route_legs(telemetry), "is_draft"
    ).selectExpr(
        *VARIANT_KEY,
        *(f"{prefix}{axis}" for prefix in ("previous_", "") for axis in ("lat", "lon")),
        "gap_seconds",
        "timestamp = start_second AS is_first",
        "timestamp = end_second AS is_last",
        "if(is_draft, timestamp, NULL) AS draft_second",
    )
    return journeys, materialize_and_release_shuffle(legs, "legs")


def build_route_paths(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Return the ``milestone`` numbers, positions and ``journeys`` count of each variant that adds a path.

    The arguments are the two DataFrames returned by :func:`build_journeys_and_legs`.
    """
    journeys = journeys.where("journeys IS NOT NULL")
    paths = _interpolate_milestones(_get_draft_legs(legs), "draft_second")
    positions = materialize_and_release_shuffle(_aggregate_positions(legs), "spots")
    for radius_m in _SMOOTHING_RADII_M:
        points = materialize_and_release_shuffle(
            _smooth_points(paths, positions, radius_m), "path-points"
        )
        paths = _interpolate_milestones(_points_to_segments(points), "milestone")
    variants = (
        journeys.select(*VARIANT_KEY, "journeys")
        .distinct()
        .join(
            _find_variants_with_new_coverage(_points_to_segments(points), paths),
            VARIANT_KEY,
        )
    )
    return materialize_and_release_shuffle(
        paths.drop("bearing").join(shuffled(variants), VARIANT_KEY), "paths"
    )


def match_stops_to_paths(paths: DataFrame, stops: DataFrame) -> DataFrame:
    """Return all stops along each path, each with its nearest ``milestone`` and its ``stop_sequence``."""
    stop_columns = [*STOP_KEY, "stop_name"]
    nearby = join_within_radius(
        paths,
        shuffled(stops).selectExpr(
            *stop_columns, "lat AS other_lat", "lon AS other_lon"
        ),
        MAX_STOP_OFFSET_M,
    )
    by_variant = Window.partitionBy(*VARIANT_KEY).orderBy("milestone", *STOP_KEY)
    return (
        nearby.groupBy(*VARIANT_KEY, *stop_columns)
        .agg(min_by("milestone", struct("distance_m", "milestone")).alias("milestone"))
        .withColumn("stop_sequence", row_number().over(by_variant))
    )


def build_route_shapes(telemetry: DataFrame, stops: DataFrame) -> DataFrame:
    """Return one row per path point and matched stop; points without a stop have null stop columns.

    ``variant`` numbers the paths of a route from 1. Routes with no observed vehicle movement have no paths.
    """
    paths = build_route_paths(*build_journeys_and_legs(telemetry))
    return paths.join(
        shuffled(match_stops_to_paths(paths, stops)),
        [*VARIANT_KEY, "milestone"],
        "left",
    ).select(
        "route_id",
        dense_rank()
        .over(Window.partitionBy("route_id").orderBy("variant"))
        .alias("variant"),
        "journeys",
        (col("milestone") + 1).alias("point_sequence"),
        (col("milestone") * MILESTONE_SPACING_M).alias("distance_m"),
        "lat",
        "lon",
        "stop_sequence",
        *STOP_KEY,
        "stop_name",
    )


def _flag_draft_journeys(journeys: DataFrame) -> DataFrame:
    """Set ``is_draft`` on each variant's most densely sampled journey of typical length."""
    recurring = journeys.where("journeys IS NOT NULL")
    # Sampled journeys cut corners far more often than they detour, so the typical length is well above the median.
    typical_lengths = recurring.groupBy(*VARIANT_KEY).agg(
        percentile_approx("length_m", 0.9).alias("ordinary_m")
    )
    candidates = recurring.join(typical_lengths, VARIANT_KEY).where(
        "length_m / ordinary_m BETWEEN 0.98 AND 1.05"
    )
    order_by = ["fineness", "start_second", "vehicle_id"]
    drafts = select_max_per_key(
        candidates.withColumn("fineness", -col("longest_leg_m")), VARIANT_KEY, order_by
    )
    journey_key = [*VARIANT_KEY, "vehicle_id", "start_second"]
    return journeys.join(
        shuffled(drafts.selectExpr(*journey_key, "true AS is_draft")),
        journey_key,
        "left",
    )


def _get_draft_legs(legs: DataFrame) -> DataFrame:
    """Return the legs of each variant's draft journey, truncated to one lap."""
    draft_legs = legs.where("draft_second IS NOT NULL")
    draft_legs = draft_legs.withColumn(
        "length_m", distance_m("previous_lat", "previous_lon", "lat", "lon")
    )
    by_variant = Window.partitionBy(*VARIANT_KEY).orderBy("draft_second")
    # Start each leg at the end of the previous one to fill the gaps left by position jumps.
    draft_legs = draft_legs.withColumns(
        {
            f"previous_{axis}": coalesce(lag(axis).over(by_variant), f"previous_{axis}")
            for axis in ("lat", "lon")
        }
    )

    # On a loop without a layover, a lap ends when a leg passes through the start again, or cuts a corner there.
    start = first(struct("previous_lat", "previous_lon")).over(by_variant)
    from_start_m, to_start_m = (
        distance_m(
            f"{prefix}lat", f"{prefix}lon", "start.previous_lat", "start.previous_lon"
        )
        for prefix in ("", "previous_")
    )
    has_left_start = F.max(to_start_m).over(by_variant) > 4 * CORRIDOR_M
    ends_lap = has_left_start & (
        from_start_m + to_start_m < math.sqrt(2) * col("length_m")
    )
    laps = count_if("closes").over(
        by_variant.rowsBetween(Window.unboundedPreceding, -1)
    )
    end_coords = {
        axis: expr(f"if(closes, start.previous_{axis}, {axis})")
        for axis in ("lat", "lon")
    }
    lap = (
        draft_legs.withColumn("start", start)
        .withColumn("closes", ends_lap)
        .withColumn("laps", laps)
        .where("laps = 0")
    )
    return lap.withColumns(end_coords)


def _aggregate_positions(legs: DataFrame) -> DataFrame:
    def snap_to_grid(prefix: str) -> Column:
        return struct(
            *(
                F.round(f"{prefix}{axis}", _POSITION_DECIMALS).alias(axis)
                for axis in ("lat", "lon")
            )
        )

    endpoints = array(
        snap_to_grid(""), when(col("is_first"), snap_to_grid("previous_"))
    )
    return (
        legs.select(*VARIANT_KEY, inline(endpoints))
        .where("lat IS NOT NULL")
        .groupBy(*VARIANT_KEY, "lat", "lon")
        .count()
    )


def _smooth_points(
    drafts: DataFrame, positions: DataFrame, radius_m: float
) -> DataFrame:
    """Compute the weighted mean of the positions around each milestone of a draft path."""
    # The grid and radius bound the positions per variant, so the aggregation and smoothing can share one shuffle.
    matched = repartition_evenly(
        join_nearest_within_radius(
            positions, drafts, radius_m, labels=["milestone"], keys=VARIANT_KEY
        ),
        *VARIANT_KEY,
    )
    moments = {
        "north": col("lat"),
        "sine": sin(radians("lon")),
        "cosine": cos(radians("lon")),
        "n": lit(1),
    }
    totals = matched.groupBy(*VARIANT_KEY, "milestone").agg(
        *(F.sum(value * col("count")).alias(name) for name, value in moments.items())
    )

    by_variant = Window.partitionBy(*VARIANT_KEY).orderBy("milestone")
    # Include adjacent milestones at half weight so that GPS noise does not inflate the path length.
    lat_sum, sin_sum, cos_sum, n = (
        col(name) + F.sum(name).over(by_variant.rangeBetween(-1, 1)) for name in moments
    )
    return totals.withColumns(
        {"lat": lat_sum / n, "lon": degrees(atan2(sin_sum, cos_sum))}
    ).drop(*moments)


def _points_to_segments(points: DataFrame) -> DataFrame:
    """Build segments between consecutive points of each variant."""
    by_variant = Window.partitionBy(*VARIANT_KEY).orderBy("milestone")
    segments = points.withColumns(
        {f"previous_{axis}": lag(axis).over(by_variant) for axis in ("lat", "lon")}
    )
    return segments.where("previous_lat IS NOT NULL")


def _find_variants_with_new_coverage(points: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the variants that cover a street or direction that no lower-numbered variant does."""
    # Grouping by position and heading bounds the row count by the street network, however many variants overlap.
    grid_coords = [
        (F.round(col(axis) * 2000) / 2000).alias(f"other_{axis}")
        for axis in ("lat", "lon")
    ]
    heading = (F.round(col("bearing") * 4 / math.pi) * math.pi / 4).alias("course")
    streets = paths.groupBy("route_id", *grid_coords, heading).agg(
        F.min("variant").alias("first_variant")
    )
    is_aligned = (
        cos(bearing("previous_lat", "previous_lon", "lat", "lon") - col("course")) > 0.3
    )
    nearby = join_within_radius(
        points.where("variant > 1"),
        shuffled(streets),
        CORRIDOR_M,
        ["route_id"],
        6 * CORRIDOR_M,
    )
    covered = (
        nearby.where(is_aligned & expr("first_variant < variant"))
        .select(*VARIANT_KEY, "milestone")
        .distinct()
    )
    uncovered = points.join(shuffled(covered), [*VARIANT_KEY, "milestone"], "left_anti")
    return (
        uncovered.groupBy(*VARIANT_KEY)
        .count()
        .where(f"variant = 1 OR count >= {_MIN_NEW_POINTS}")
        .drop("count")
    )


def _interpolate_milestones(segments: DataFrame, order_by: str) -> DataFrame:
    """Interpolate evenly spaced points along each variant's polyline, with the last point near its end."""
    by_variant = Window.partitionBy(*VARIANT_KEY).orderBy(order_by)
    endpoints = ("previous_lat", "previous_lon", "lat", "lon")
    rounding_offset = when(lead(order_by).over(by_variant).isNull(), 0.5).otherwise(0)
    fraction_to_end = greatest(
        col("until_m") - col("milestone") * MILESTONE_SPACING_M, lit(0)
    ) / col("length_m")
    lon_offset = wrap_longitude(col("previous_lon") - col("lon")) * fraction_to_end
    return (
        segments.withColumn("length_m", distance_m(*endpoints))
        .where("length_m > 0")
        .withColumn("until_m", F.sum("length_m").over(by_variant))
        .withColumn(
            "reached",
            floor(col("until_m") / MILESTONE_SPACING_M + rounding_offset).cast("int"),
        )
        .withColumn("reached_before", lag("reached", default=-1).over(by_variant))
        .where("reached > reached_before")
        .withColumn("milestone", explode(expr("sequence(reached_before + 1, reached)")))
        .select(
            *VARIANT_KEY,
            "milestone",
            (col("lat") + (col("previous_lat") - col("lat")) * fraction_to_end).alias(
                "lat"
            ),
            wrap_longitude(col("lon") + lon_offset).alias("lon"),
            bearing(*endpoints).alias("bearing"),
        )
    )
