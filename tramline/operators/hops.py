"""Minimum hop counts between all connected nodes, where nodes that share a *hub* are one hop apart.

Uses multi-source breadth-first search (BFS). It traverses hubs instead of enumerating pairs of their
members, and each row encodes 64 origins as a bitmask (Then et al., "The more the merrier:
efficient multi-source graph traversal", 2014). Only the final result is expanded to one row per pair.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    lit,
    monotonically_increasing_id,
)

from tramline.session import repartition_evenly
from tramline.sources.scratch import materialize, materialize_with_count

# A search this deep with at most this many origins per frontier node is on long chains, so it uses path doubling.
_CHAIN_DEPTH = 4
_CHAIN_WIDTH = 16

# In each row, ``mask`` marks which of the 64 origins in ``block`` reach ``node`` in ``hops``.
_REACHABILITY_COLUMNS = ("block", "node", "hops", "mask")


def compute_hop_counts(memberships: DataFrame) -> DataFrame:
    """Compute ``hops`` from each ``origin`` to every other ``node``, given a materialized ``node``/``hub`` table."""
    origins = materialize(_assign_origin_bits(memberships), "origins")
    frontier = origins.selectExpr("block", "origin AS node", "0 AS hops", "bit AS mask")
    levels, depth = [frontier], 0
    while True:
        visited = reduce(DataFrame.union, levels)
        if depth >= _CHAIN_DEPTH and _measure_frontier_width(frontier) <= _CHAIN_WIDTH:
            discovered = _filter_unvisited(
                _expand_by_doubling(
                    frontier, _decode_reachable_pairs(visited, origins)
                ),
                visited,
            )
            depth *= 2
        else:
            # A single hop can only revisit the frontier or the level before it.
            discovered = _filter_unvisited(
                _expand_frontier(frontier, memberships),
                reduce(DataFrame.union, levels[-2:]),
            )
            depth += 1
        discovered, frontier_size = materialize_with_count(
            discovered, "hops", col("hops") == depth
        )
        levels.append(discovered)
        if not frontier_size:
            return _decode_reachable_pairs(reduce(DataFrame.union, levels[1:]), origins)
        frontier = discovered.where(col("hops") == depth)


def _assign_origin_bits(memberships: DataFrame) -> DataFrame:
    """Assign each node a block and a bit. Nodes of the same hub share a block because their traversals overlap."""
    sorted_nodes = (
        memberships.groupBy("node")
        .agg(F.min("hub").alias("hub"))
        .orderBy("hub", "node")
    )
    return sorted_nodes.withColumn("number", monotonically_increasing_id()).selectExpr(
        "node AS origin",
        "number div 64 AS block",
        "shiftleft(1L, int(number % 64)) AS bit",
    )


def _expand_frontier(frontier: DataFrame, memberships: DataFrame) -> DataFrame:
    frontier_memberships = repartition_evenly(frontier, "block").join(
        memberships, "node"
    )
    hubs = frontier_memberships.groupBy("block", "hub", "hops").agg(
        bit_or("mask").alias("mask")
    )
    return hubs.join(memberships, "hub").withColumn("hops", col("hops") + 1)


def _expand_by_doubling(frontier: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each frontier node by all known paths from it, doubling the search depth in one step."""
    outgoing_paths = pairs.selectExpr(
        "origin AS node", "node AS beyond", "hops AS more_hops"
    )
    return frontier.join(outgoing_paths, "node").selectExpr(
        "block", "beyond AS node", "hops + more_hops AS hops", "mask"
    )


def _filter_unvisited(reached: DataFrame, visited: DataFrame) -> DataFrame:
    """Keep only unvisited origin-node pairs, each at its minimum hop count."""
    fewer_hops_window = (
        Window.partitionBy("block", "node")
        .orderBy("hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        reached.select(*_REACHABILITY_COLUMNS)
        .union(visited.withColumn("hops", lit(-1)))
        .groupBy("block", "node", "hops")
        .agg(bit_or("mask").alias("mask"))
        .withColumn("earlier", bit_or("mask").over(fewer_hops_window))
        .selectExpr("block", "node", "hops", "mask & ~coalesce(earlier, 0) AS mask")
        .where("hops > 0 AND mask != 0")
    )


def _decode_reachable_pairs(reachability: DataFrame, origins: DataFrame) -> DataFrame:
    by_origin = (
        repartition_evenly(reachability, "block")
        .join(origins, "block")
        .where("mask & bit != 0")
    )
    return by_origin.select("origin", "node", "hops")


def _measure_frontier_width(frontier: DataFrame) -> int:
    origin_counts = frontier.groupBy("node").agg(
        F.sum(bit_count("mask")).alias("origins")
    )
    return origin_counts.agg(F.max("origins")).first()[0]
