"""Distance-based spatial joins.

Positions are indexed on a 3D grid of cubes. Two positions within a given surface distance are also within that
distance on each axis, so replicating one side to every cube in range turns the distance condition into an
equi-join. No pair is missed or duplicated, even at the poles and the antimeridian.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    sequence,
    struct,
    transform,
    when,
)

from tramline.functions.geo import cartesian_m, distance_m
from tramline.operators.nearest import join_nearest_by_key
from tramline.session import shuffled, repartition_evenly
from tramline.sources.scratch import materialize, materialize_with_count

CUBE_KEY = ("_cube_x", "_cube_y", "_cube_z")

# Well above floating-point rounding error and well below any distance of interest.
_TOLERANCE_M = 1e-6
# Maximum number of candidate lists to broadcast, as they take about ten times their on-disk size in memory.
_BROADCAST_LISTS = 100_000


def join_within_radius(
    points: DataFrame,
    others: DataFrame,
    radius_m: float,
    keys: Sequence[str] = (),
    cube_m: float | None = None,
) -> DataFrame:
    """Join ``points`` to ``others`` where ``keys`` match and ``distance_m`` is at most the radius.

    ``points`` has ``lat`` and ``lon``; ``others`` has ``other_lat`` and ``other_lon`` and is replicated,
    eight times by default. A larger ``cube_m`` reduces replication but compares more candidates.
    Each pair keeps its point's :data:`CUBE_KEY`; including it in a subsequent grouping avoids a shuffle.
    """
    cube_size = cube_m or 2 * radius_m
    return (
        _with_cube_indexes(points, cube_size)
        .join(_explode_to_nearby_cubes(others, radius_m, cube_size), [*keys, *CUBE_KEY])
        .withColumn("distance_m", distance_m("lat", "lon", "other_lat", "other_lon"))
        .where(col("distance_m") <= radius_m)
    )


def join_nearest_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    labels: Sequence[str],
    keys: Sequence[str] = (),
    shortlist: int = 64,
) -> DataFrame:
    """Inner join each point to the ``labels`` of its nearest target within the radius, the lowest on ties.

    Both sides have ``lat`` and ``lon``. Candidates are collected per cube, so each point needs one lookup
    and no further aggregation. Only cubes with more than ``shortlist`` candidates are searched by subdivision.
    With ``keys``, points only match targets with the same key; see :func:`join_nearest_by_key`.
    """
    if keys:
        return join_nearest_by_key(points, targets, radius_m, labels, keys)
    by_position = targets.groupBy(
        col("lat").alias("other_lat"), col("lon").alias("other_lon")
    )
    cube_size = 2 * radius_m
    candidates = _explode_to_nearby_cubes(
        by_position.agg(F.min(struct(*labels)).alias("_target")), radius_m, cube_size
    )
    sparse_points, dense_points = _look_up_candidates(
        points, candidates, cube_size, shortlist
    )
    sparse_matches = _with_nearest(sparse_points, radius_m)
    if dense_points is None:
        return sparse_matches

    position_cols = ["lat", "lon"]
    dense_candidates = _subdivide_dense_cubes(
        dense_points.select(*position_cols, *CUBE_KEY).distinct(),
        candidates,
        cube_size,
        shortlist,
    )
    dense_matches = materialize(
        _with_nearest(dense_candidates, radius_m).drop(*CUBE_KEY), "nearest"
    )
    return sparse_matches.unionByName(points.join(dense_matches, position_cols))


def huddle(radius_m: float) -> Column:
    """Return a grid cell key for ``lat`` and ``lon``. All positions in a cell are within the radius of each other.

    A dense group of any size maps to a few cells, and positions within a cell need no pairwise comparison.
    """
    # Keep the cube's diagonal slightly below the radius, as an arc is longer than its chord.
    cube_size = 0.999 * radius_m / math.sqrt(3)
    return concat_ws(
        ":", *(index.cast("string") for index in _cube_indexes(cube_size).values())
    )


def _cube_indexes(cube_size: float) -> dict[str, Column]:
    return {
        axis: floor(coord / cube_size)
        for axis, coord in zip(CUBE_KEY, cartesian_m("lat", "lon"))
    }


def _with_cube_indexes(points: DataFrame, cube_size: float) -> DataFrame:
    return points.withColumns(_cube_indexes(cube_size))


def _explode_to_nearby_cubes(
    others: DataFrame, radius_m: float, cube_size: float
) -> DataFrame:
    padded_radius = radius_m + _TOLERANCE_M
    for axis, coord in zip(CUBE_KEY, cartesian_m("other_lat", "other_lon")):
        indexes = sequence(
            floor((coord - padded_radius) / cube_size),
            floor((coord + padded_radius) / cube_size),
        )
        others = others.withColumn(axis, explode(indexes))
    return others


def _look_up_candidates(
    points: DataFrame, candidates: DataFrame, cube_size: float, shortlist: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return points in sparse cubes with their ``_candidates``, and points in dense cubes (None if no cube is dense)."""
    cube_keys = list(CUBE_KEY)
    density_flags = candidates.groupBy(*cube_keys).agg(
        (count("*") > shortlist).alias("_crowded")
    )
    candidate_struct = when(
        ~col("_crowded"), struct("other_lat", "other_lon", "_target")
    )
    by_cube = candidates.join(shuffled(density_flags), cube_keys).groupBy(
        *cube_keys, "_crowded"
    )
    candidate_lists, dense_cube_count = materialize_with_count(
        by_cube.agg(collect_list(candidate_struct).alias("_candidates")),
        "shortlists",
        col("_crowded"),
    )
    indexed_points = _with_cube_indexes(points, cube_size)
    sparse_lists = candidate_lists.where("NOT _crowded")
    if candidate_lists.count() > _BROADCAST_LISTS:
        # A shuffle hash join builds on the candidate lists, so the points are streamed without sorting or spilling.
        sparse_lists = sparse_lists.hint("shuffle_hash")
    sparse_points = indexed_points.join(sparse_lists, cube_keys).select(
        *points.columns, "_candidates"
    )
    dense_points = (
        indexed_points.join(candidate_lists.where("_crowded"), cube_keys, "left_semi")
        if dense_cube_count
        else None
    )
    return sparse_points, dense_points


def _subdivide_dense_cubes(
    positions: DataFrame, candidates: DataFrame, cube_size: float, shortlist: int
) -> DataFrame:
    """Subdivide dense cubes until each position has at most ``shortlist`` entries in ``_candidates``."""
    results = []
    while positions is not None:
        cube_size /= 4
        positions = materialize(positions, "crowded")
        candidates = materialize(
            _prune_candidates(candidates, positions, cube_size), "candidates"
        )
        sparse_positions, positions = _look_up_candidates(
            positions, candidates, cube_size, shortlist
        )
        results.append(sparse_positions)
    return reduce(DataFrame.unionByName, results)


def _with_nearest(points: DataFrame, radius_m: float) -> DataFrame:
    def pair_with_distance(candidate: Column) -> Column:
        distance = distance_m(
            "lat", "lon", candidate["other_lat"], candidate["other_lon"]
        )
        return struct(distance.alias("_metres"), candidate["_target"].alias("_target"))

    # Unpack with a generator so the search is not re-evaluated for the filter and for each label.
    nearest = inline(array(array_min(transform("_candidates", pair_with_distance))))
    matched = points.select("*", nearest).where(col("_metres") <= radius_m)
    return matched.select("*", "_target.*").drop("_candidates", "_metres", "_target")


def _prune_candidates(
    candidates: DataFrame, points: DataFrame, cube_size: float
) -> DataFrame:
    """Return the candidates for each subcube of side ``cube_size`` that contains a point.

    Each subcube keeps the candidate nearest to one anchor point. Another candidate can be nearest elsewhere in
    the subcube only if the perpendicular bisector of the two passes within one subcube diagonal of the anchor.
    """
    position = struct("lat", "lon")
    diagonal = (
        math.sqrt(3) * cube_size + _TOLERANCE_M if cube_size > _TOLERANCE_M else 0.0
    )
    subcube = struct(
        *(index.alias(axis) for axis, index in _cube_indexes(cube_size).items())
    ).alias("_smaller")
    anchors = points.groupBy(*CUBE_KEY, subcube).agg(
        F.min(position).alias("_anchor"),
        when(F.min(position) == F.max(position), 0.0)
        .otherwise(diagonal)
        .alias("_diagonal"),
    )
    anchor_distances = (
        repartition_evenly(anchors, "_smaller")
        .join(candidates, list(CUBE_KEY))
        .withColumn(
            "_metres",
            distance_m("_anchor.lat", "_anchor.lon", "other_lat", "other_lon"),
        )
    )
    candidate_struct = struct("_metres", "_target", "other_lat", "other_lon")
    nearest_to_anchor = anchor_distances.groupBy("_smaller").agg(
        F.min(candidate_struct).alias("_favourite")
    )
    separation = distance_m(
        "other_lat", "other_lon", "_favourite.other_lat", "_favourite.other_lon"
    )
    can_be_nearest = (
        F.pow("_metres", 2) - F.pow("_favourite._metres", 2)
        < 2 * col("_diagonal") * separation
    )
    return (
        anchor_distances.join(nearest_to_anchor, "_smaller")
        .where(can_be_nearest | (candidate_struct == col("_favourite")))
        .select("_smaller.*", "other_lat", "other_lon", "_target")
    )
