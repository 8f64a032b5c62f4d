"""Single-linkage clustering: two positions share a cluster if a path of edges within the radius connects them.

Enumerating all edges would take quadratic time in dense areas. Instead, positions are bucketed into grid cells
(the ``huddle`` column) small enough to be fully connected, and only neighbouring cells are checked for an edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hypot, struct

from tramline.functions.geo import cartesian_m, distance_m
from tramline.operators.components import with_components
from tramline.operators.spatial import huddle, join_within_radius
from tramline.sources.scratch import materialize, materialize_with_count


def with_clusters(
    points: DataFrame, radius_m: float, comparison_threshold: int = 1024
) -> DataFrame:
    """Add an opaque ``cluster`` label to rows with ``lat`` and ``lon``. The input is read several times.

    Cell pairs that need more than ``comparison_threshold`` comparisons are deferred until all other edges are known.
    In dense areas those edges connect nearly all deferred pairs, and only the rest are compared point by point.
    """
    bucketed_points = points.withColumn("huddle", huddle(radius_m))
    positions = bucketed_points.select("huddle", "lat", "lon").distinct()
    is_expensive = ~col("linked") & (col("comparisons") > comparison_threshold)
    candidate_pairs, deferred_count = materialize_with_count(
        _find_candidate_pairs(positions, radius_m), "neighbours", is_expensive
    )

    edges = _filter_linked_pairs(
        candidate_pairs.where(~is_expensive), positions, radius_m
    )
    if deferred_count:
        partial_components = materialize(
            with_components(positions.select("huddle").distinct(), "huddle", edges),
            "huddles",
        )
        unresolved_pairs = (
            candidate_pairs.where(is_expensive)
            .join(
                partial_components.selectExpr(
                    "huddle AS a", "component AS component_a"
                ),
                "a",
            )
            .join(
                partial_components.selectExpr(
                    "huddle AS b", "component AS component_b"
                ),
                "b",
            )
            .where("component_a != component_b")
        )
        edges = edges.union(_filter_linked_pairs(unresolved_pairs, positions, radius_m))
    return with_components(bucketed_points, "huddle", edges).selectExpr(
        *points.columns, "component AS cluster"
    )


def _find_candidate_pairs(positions: DataFrame, radius_m: float) -> DataFrame:
    """Return cell pairs ``a`` and ``b`` that may share an edge, with ``linked`` set if their first positions do."""
    x, y, z = (F.max(coord) - F.min(coord) for coord in cartesian_m("lat", "lon"))
    # Diagonal of the positions' bounding box, padded to account for the Earth's curvature.
    width = hypot(hypot(x, y), z) * 1.001
    cells = (
        positions.groupBy("huddle")
        .agg(
            F.min(struct("lat", "lon")).alias("first"),
            count("*").alias("size"),
            width.alias("width"),
        )
        .select("huddle", "first.*", "size", "width")
    )
    pairs = join_within_radius(
        cells.toDF("a", "lat", "lon", "size_a", "width_a"),
        cells.toDF("b", "other_lat", "other_lon", "size_b", "width_b"),
        3 * radius_m,
    )
    distance = col("distance_m")
    is_candidate = distance <= col("width_a") + col("width_b") + radius_m
    return pairs.where((col("a") < col("b")) & is_candidate).select(
        "a",
        "b",
        (distance <= radius_m).alias("linked"),
        expr("size_a * size_b AS comparisons"),
    )


def _filter_linked_pairs(
    candidate_pairs: DataFrame, positions: DataFrame, radius_m: float
) -> DataFrame:
    """Keep the cell pairs that have at least one pair of positions within the radius."""
    is_within_radius = distance_m("lat", "lon", "other_lat", "other_lon") <= radius_m
    confirmed_pairs = (
        candidate_pairs.where("NOT linked")
        .join(positions.toDF("a", "lat", "lon"), "a")
        .join(
            positions.toDF("other", "other_lat", "other_lon"),
            expr("b = other") & is_within_radius,
            "left_semi",
        )
    )
    edges = (
        candidate_pairs.where("linked")
        .select("a", "b")
        .union(confirmed_pairs.select("a", "b").distinct())
    )
    return materialize(edges, "links")
