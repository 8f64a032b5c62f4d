"""Nearest-neighbour join against the few targets that share a point's key, such as the milestones on its path."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tramline.functions.geo import EARTH_RADIUS_M
from tramline.operators.gathering import sort_partitions_by_key
from tramline.session import register_pickle_by_value
from tramline.sources.scratch import materialize

register_pickle_by_value(__name__)

POINTS_PER_SALT_BUCKET = 200_000

# Number of pairwise distances to compute at once.
_PAIRS_PER_BLOCK = 1 << 15


def join_nearest_by_key(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    labels: Sequence[str],
    keys: Sequence[str],
    ends: Sequence[str] = ("",),
    points_per_bucket: int = POINTS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join each point to the ``labels`` of its nearest same-key target within the radius, the lowest on ties.

    Each side is shuffled once. Skewed keys are salted, and their targets are replicated to every salt bucket.
    A key's targets must fit in one task. A row may have several positions, with ``ends`` listing the prefixes of their
    ``lat`` and ``lon`` columns. Every position must match a target, whose labels get the same prefix.
    """
    points = points.dropna(subset=list(keys))
    skewed_keys = (
        points.groupBy(*keys)
        .agg(ceil(count("*") / points_per_bucket).alias("_lanes"))
        .where("_lanes > 1")
    )
    skewed_keys = materialize(skewed_keys, "lanes")
    num_salts = coalesce("_lanes", lit(1))
    point_salt = pmod(xxhash64(*points.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_points = points.join(skewed_keys, list(keys), "left").select(
        *points.columns, point_salt.alias("_lane")
    )
    salted_targets = targets.join(skewed_keys, list(keys), "left").select(
        *keys, *labels, "lat", "lon", all_salts.alias("_lane")
    )
    # Prefix the columns to avoid ambiguous references when both sides derive from the same table.
    salted_targets = salted_targets.toDF(
        *(f"_{name}" for name in salted_targets.columns)
    )

    def match_nearest(point_table: pa.Table, target_table: pa.Table) -> pa.Table:
        target_table = target_table.sort_by(
            [(f"_{label}", "ascending") for label in labels], null_placement="at_start"
        )
        target_coords = _to_cartesian_m(target_table, "_")
        for prefix in ends:
            nearest = _find_nearest_indices(
                _to_cartesian_m(point_table, prefix), target_coords, radius_m
            )
            point_table = point_table.filter(nearest >= 0)
            target_indices = nearest[nearest >= 0]
            for label in labels:
                point_table = point_table.append_column(
                    f"{prefix}{label}", target_table[f"_{label}"].take(target_indices)
                )
        return point_table

    column_types = {field.name: field.dataType for field in points.schema} | {
        "_lane": salted_points.schema["_lane"].dataType
    }
    column_types |= {
        f"{prefix}{label}": targets.schema[label].dataType
        for prefix in ends
        for label in labels
    }
    schema = StructType([StructField(*field) for field in column_types.items()])
    salted_keys = [*keys, "_lane"]
    cogrouped = (
        sort_partitions_by_key(salted_points, *keys)
        .groupBy(*salted_keys)
        .cogroup(salted_targets.groupBy(*(f"_{name}" for name in salted_keys)))
    )
    return cogrouped.applyInArrow(match_nearest, schema).drop("_lane")


def _to_cartesian_m(table: pa.Table, prefix: str) -> np.ndarray:
    """Convert positions to Earth-centred Cartesian coordinates in metres, with one row per axis."""
    lat, lon = (
        np.radians(table[f"{prefix}{axis}"].to_numpy()) for axis in ("lat", "lon")
    )
    cos_lat = np.cos(lat)
    return (
        np.array([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)])
        * EARTH_RADIUS_M
    )


def _find_nearest_indices(
    points: np.ndarray, targets: np.ndarray, radius_m: float
) -> np.ndarray:
    """Return the index of each point's nearest target (the first on ties), or -1 if none is within the radius.

    Points are split at the median until each block forms few enough pairs with its candidate targets.
    """
    chord_m = 2 * EARTH_RADIUS_M * np.sin(min(radius_m / EARTH_RADIUS_M, np.pi) / 2)
    nearest = np.full(points.shape[1], -1)
    blocks = [(np.flatnonzero(np.isfinite(points[0])), np.arange(targets.shape[1]))]
    while blocks:
        point_indices, target_indices = blocks.pop()
        if not point_indices.size:
            continue
        block, candidates = points.take(point_indices, axis=1), targets.take(
            target_indices, axis=1
        )
        bbox_min = block.min(axis=1, keepdims=True)
        bbox_max = block.max(axis=1, keepdims=True)
        target_indices = target_indices[
            (
                (candidates >= bbox_min - radius_m)
                & (candidates <= bbox_max + radius_m)
            ).all(axis=0)
        ]
        if (
            point_indices.size > 1
            and point_indices.size * target_indices.size > _PAIRS_PER_BLOCK
        ):
            mid = point_indices.size // 2
            point_indices = point_indices[
                block[(bbox_max - bbox_min).argmax()].argpartition(mid)
            ]
            blocks += [
                (point_indices[:mid], target_indices),
                (point_indices[mid:], target_indices),
            ]
        elif target_indices.size:
            x, y, z = (
                np.subtract.outer(point_axis, target_axis[target_indices]) ** 2
                for point_axis, target_axis in zip(block, targets)
            )
            sq_distances = x + y + z
            closest = sq_distances.argmin(axis=1)
            nearest[point_indices] = np.where(
                sq_distances[np.arange(point_indices.size), closest] <= chord_m**2,
                target_indices[closest],
                -1,
            )
    return nearest
