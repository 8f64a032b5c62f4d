"""Network connectivity by shared vehicles, transfers and travel time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, floor, lit, xxhash64

from tramline.functions.geo import CELL, cell_id, cell_of_id, map_cell
from tramline.functions.readings import has_valid_position, has_values
from tramline.operators.components import with_components
from tramline.operators.hops import compute_hop_counts
from tramline.operators.paths import find_shortest_paths
from tramline.operators.sequences import legs, deduplicate_vehicle_points
from tramline.operators.telemetry import filter_located_observations
from tramline.sources.scratch import materialize

# Minimum observations needed to associate a route with a vehicle or a cell; fewer are treated as noise.
MIN_OBSERVATIONS = 5


def find_interlined_groups(telemetry: DataFrame) -> DataFrame:
    """Assign each served route to a connected component of routes that share vehicles, directly or transitively."""
    counts = (
        telemetry.where(has_values("vehicle_id", "route_id"))
        .groupBy("vehicle_id", "route_id")
        .count()
    )
    assignments = counts.where(col("count") >= MIN_OBSERVATIONS).selectExpr(
        "vehicle_id", "route_id AS b"
    )
    # Link a vehicle's routes to its lowest route ID, and count the vehicle there, to avoid generating all route pairs.
    min_routes = assignments.groupBy("vehicle_id").agg(F.min("b").alias("a"))
    edges = materialize(
        assignments.join(min_routes, "vehicle_id").groupBy("a", "b").count(), "ties"
    )
    routes = edges.groupBy(col("b").alias("route_id")).agg(
        expr("sum(if(a = b, count, 0)) AS vehicles")
    )

    route_components = with_components(
        routes, "route_id", edges.where("a != b").select("a", "b")
    )
    groups = route_components.groupBy("component").agg(
        F.min("route_id").alias("group_route_id"),
        count("*").alias("group_routes"),
        F.sum("vehicles").alias("group_vehicles"),
    )
    return (
        route_components.select("route_id", "component")
        .join(groups, "component")
        .drop("component")
    )


def compute_transfer_hops(telemetry: DataFrame) -> DataFrame:
    """Compute the minimum number of transfers between connected routes. A transfer requires a shared grid cell."""
    observations = telemetry.where(has_values("route_id") & has_valid_position())
    served_cells = materialize(_find_served_cells(observations), "served-cells")
    # Many cells along a shared street have the same routes, so deduplicate them by a 128-bit hash of the route set.
    digest = [
        bit_xor(xxhash64(lit(seed), "route_id")).alias(f"digest_{seed}")
        for seed in (1, 2)
    ]
    hubs = (
        served_cells.groupBy("cell")
        .agg(count("*").alias("routes"), *digest)
        .where("routes > 1")
        .groupBy("routes", "digest_1", "digest_2")
        .agg(F.min("cell").alias("cell"))
    )
    memberships = served_cells.join(hubs, "cell", "left_semi").selectExpr(
        "route_id AS node", "cell AS hub"
    )
    hops = compute_hop_counts(materialize(memberships, "transfer-cells"))
    return hops.selectExpr(
        "origin AS from_route_id", "node AS to_route_id", "hops AS transfers"
    )


def compute_interchange_travel_times(
    telemetry: DataFrame, min_moves: int = 3, region_cells: int = 128
) -> DataFrame:
    """Compute each grid cell's shortest travel time, and its link count, from any cell served by multiple routes.

    A link between cells requires ``min_moves`` observed moves and is weighted by their median duration. The search
    is partitioned into regions of ``region_cells`` by ``region_cells``, each processed by a single task.
    """

    def get_region_id(node_column: str) -> Column:
        return cell_id(
            *(
                floor(index / region_cells)
                for index in cell_of_id(col(node_column)).values()
            )
        )

    observations = filter_located_observations(telemetry, "vehicle_id", "route_id")
    interchanges = (
        _find_served_cells(observations)
        .groupBy(col("cell").alias("node"))
        .count()
        .where("count > 1")
    )
    regions = {
        "region": get_region_id("node"),
        "next_region": get_region_id("next_node"),
    }
    shortest_paths = find_shortest_paths(
        materialize(
            interchanges.withColumn("region", regions["region"]), "interchanges"
        ),
        materialize(
            _build_cell_links(observations, min_moves).withColumns(regions),
            "cell-links",
        ),
    )
    reachable_cells = shortest_paths.withColumns(cell_of_id(col("node")))
    return reachable_cells.selectExpr(*CELL, "cost AS travel_seconds", "steps AS links")


def _find_served_cells(observations: DataFrame) -> DataFrame:
    counts = observations.groupBy(
        "route_id", cell_id(*map_cell().values()).alias("cell")
    ).count()
    return counts.where(col("count") >= MIN_OBSERVATIONS).drop("count")


def _build_cell_links(observations: DataFrame, min_moves: int) -> DataFrame:
    points = deduplicate_vehicle_points(observations, "lat", "lon").withColumn(
        "cell", cell_id(*map_cell().values())
    )
    histogram = (
        legs(points, ["cell"])
        .where("cell != previous_cell")
        .groupBy(
            col("previous_cell").alias("node"),
            col("cell").alias("next_node"),
            "gap_seconds",
        )
        .count()
    )
    # Window partitions stay small: each link has at most one row per possible leg duration in seconds.
    by_link = Window.partitionBy("node", "next_node")
    moves = F.sum("count")
    return (
        histogram.withColumns(
            {
                "moves": moves.over(by_link),
                "so_far": moves.over(by_link.orderBy("gap_seconds")),
            }
        )
        .where((col("moves") >= min_moves) & (col("so_far") * 2 >= col("moves")))
        .groupBy("node", "next_node")
        .agg(F.min("gap_seconds").alias("cost"))
    )
