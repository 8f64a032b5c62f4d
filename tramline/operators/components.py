"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its local edges, each node takes the lowest-ranked
representative from any task, and the edges are rewritten between representatives. The rank is a hash
reseeded on each iteration, which shrinks any graph by a constant factor in expectation (Boegeholz,
Brand and Todor, "In-database connected component analysis", 2020). The number of iterations is therefore
logarithmic regardless of graph diameter, and no component has to fit in a single task.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from tramline.session import register_pickle_by_value
from tramline.sources.scratch import materialize, materialize_with_count

register_pickle_by_value(__name__)


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add an opaque ``component`` label that rows share if and only if their nodes are connected.

    ``edges`` is undirected, with non-null columns ``a`` and ``b`` of the same numeric or string type as ``node_col``.
    It is read twice, so it should be cheap to compute.
    """
    labelled = df.withColumn("component", col(node_col))
    for iteration in count():
        representatives = materialize(
            _select_representatives(edges, iteration), "representatives"
        )
        labelled = _relabel_nodes(labelled, "component", representatives)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives), "b", representatives
        ).where("a != b")
        undirected_edges = contracted_edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, edge_count = materialize_with_count(undirected_edges, "edges")
        if not edge_count:
            return labelled.select(*df.columns, "component")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    # Rebalancing co-locates each node's edges and splits those of high-degree nodes across tasks.
    edges_by_node = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    ).hint("rebalance", "a")
    candidates = (
        edges_by_node.sortWithinPartitions("a")
        .selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
        )
        .mapInPandas(
            _merge_batches, f"node {node_type}, offered {node_type}, rank bigint"
        )
    )
    return candidates.groupBy("node").agg(
        min_by("offered", "rank").alias("representative")
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    return (
        df.join(representatives.withColumnRenamed("node", column), column, "left")
        .withColumn(column, coalesce("representative", column))
        .drop("representative")
    )


def _merge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node it is connected to within its batch."""
    for edges in batches:
        endpoints = pd.concat([edges["a"], edges["b"]], ignore_index=True)
        ranks = pd.concat([edges["rank_a"], edges["rank_b"]], ignore_index=True)
        nodes = (
            pd.DataFrame({"node": endpoints, "rank": ranks})
            .drop_duplicates("node")
            .sort_values("rank")
        )
        src, dst = np.split(pd.Index(nodes["node"]).get_indexer(endpoints), 2)
        roots = nodes.iloc[find_component_roots(len(nodes), src, dst)]
        yield nodes.assign(
            offered=roots["node"].to_numpy(), rank=roots["rank"].to_numpy()
        )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to ``num_nodes`` - 1 to the lowest node in their component, given edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
