"""Shortest paths. Each iteration is materialized in shared scratch storage, so a lost executor costs one iteration."""

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tramline.session import register_pickle_by_value
from tramline.sources.scratch import materialize_with_count

register_pickle_by_value(__name__)


def find_shortest_paths(origins: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from any origin to each reachable ``node``, and the fewest ``steps`` at that cost.

    The graph must be partitioned into regions of bounded size. ``origins`` has ``node`` and ``region``; ``links``
    has those for its source, ``next_node`` and ``next_region`` for its destination, and a non-negative ``cost``.
    All are integers. Each iteration solves whole regions in parallel, so the number of iterations depends on
    how many region boundaries a path crosses rather than how many links it has.
    """
    best_paths = origins.selectExpr(
        "region", "node", "0L AS cost", "0 AS steps", "true AS unsettled"
    )
    while True:
        entries = best_paths.where("unsettled")
        active_links = links.join(
            entries.select("region").distinct(), "region", "left_semi"
        )
        candidate_paths = (
            entries.groupBy("region")
            .cogroup(active_links.groupBy("region"))
            .applyInPandas(
                _run_dijkstra_in_region,
                "region bigint, node bigint, cost bigint, steps int, unsettled boolean",
            )
        )
        # False sorts first, so a node reached from another region stays unsettled only if its path improved.
        updated_paths = (
            candidate_paths.unionByName(best_paths.withColumn("unsettled", lit(False)))
            .groupBy("region", "node")
            .agg(F.min(struct("cost", "steps", "unsettled")).alias("best"))
            .select("region", "node", "best.*")
        )
        best_paths, unsettled_count = materialize_with_count(
            updated_paths, "paths", col("unsettled")
        )
        if not unsettled_count:
            return best_paths.select("node", "cost", "steps")


def _run_dijkstra_in_region(
    key: tuple, entries: pd.DataFrame, links: pd.DataFrame
) -> pd.DataFrame:
    """Run Dijkstra's algorithm from a region's entry nodes, ending each path at its first node outside the region."""
    (region,) = key
    adjacency = defaultdict(list)
    for link in links.itertuples(index=False):
        adjacency[link.node].append(link)
    queue = sorted(
        entries[["cost", "steps", "node", "region"]].itertuples(index=False, name=None)
    )
    visited = {}
    while queue:
        cost, steps, node, node_region = heapq.heappop(queue)
        if node not in visited:
            visited[node] = (node_region, node, cost, steps, node_region != region)
            for link in adjacency[node]:
                heapq.heappush(
                    queue,
                    (cost + link.cost, steps + 1, link.next_node, link.next_region),
                )
    return pd.DataFrame(
        list(visited.values()), columns=["region", "node", "cost", "steps", "unsettled"]
    )
