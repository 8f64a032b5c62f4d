"""Similarity self-join using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a prefix trie over a few hashes of every signature, stored as a sorted list in which a trie node is a
contiguous range. Each item starts at the longest prefix it shares with a neighbour. The prefix is then shortened
until pairs at the similarity threshold are found with the target recall. If a shorter prefix would reach an
oversized node, such as all texts sharing a boilerplate passage, the longest prefix that meets the minimum recall
is used instead.

The lists are range-partitioned and node sizes are computed by aggregation, so no node has to fit in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, sequence

from tramline.session import register_pickle_by_value
from tramline.sources.scratch import materialize

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class LSHForestConfig:
    trees: int = 32
    depth: int = 8
    # Probability of finding a pair exactly at the similarity threshold. Recall is higher for more similar pairs.
    target_recall: float = 0.99999
    # Minimum recall, for pairs whose prefixes are shared by more than ``crowd`` items in every tree.
    least_recall: float = 0.999
    crowd: int = 64

    def recall(self, similarity: float, prefix_len: int) -> float:
        """Return the probability that a pair shares a prefix of length ``prefix_len`` in at least one tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    def prefix_for(self, similarity: float, recall: float) -> int:
        """Return the maximum prefix length that achieves ``recall`` at the given similarity."""
        for prefix_len in range(self.depth, 0, -1):
            if self.recall(similarity, prefix_len) >= recall:
                return prefix_len
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {recall} at a similarity of {similarity}"
        )


def find_candidate_nodes(
    items: DataFrame, config: LSHForestConfig, threshold: float
) -> DataFrame:
    """Return ``item`` and ``pivots`` for each item that has a candidate match.

    ``items`` must have the columns ``item`` (a zero-based id) and ``signature``. ``pivots`` identifies the item's node
    in each tree by the lowest item id in that node, or by a negative id unique to the item if it is a singleton.
    Two items form a candidate pair if and only if they have the same pivot in at least one tree.
    """
    min_prefix_len = config.prefix_for(threshold, config.target_recall)
    max_prefix_len = max(
        min_prefix_len, config.prefix_for(threshold, config.least_recall)
    )
    entries = _build_sorted_paths(items, config)
    matched = entries.mapInArrow(
        lambda batches: _filter_by_shared_prefix(batches, config.depth, min_prefix_len),
        entries.schema,
    )
    prefixes = (
        materialize(matched, "forest-matches")
        .withColumn(
            "length", explode(sequence(lit(max_prefix_len), lit(min_prefix_len)))
        )
        .selectExpr("item", "length", "substring(path, 1, 2 + 2 * length) AS prefix")
    )
    nodes = prefixes.groupBy("prefix", "length").agg(
        count("*").alias("size"), F.min("item").alias("pivot")
    )
    candidate_nodes = materialize(
        nodes.where(
            f"size > 1 AND (length = {max_prefix_len} OR size <= {config.crowd})"
        ),
        "forest-nodes",
    )
    tree = expr("int(conv(hex(substring(prefix, 1, 2)), 16, 10))")
    item_nodes = prefixes.join(
        candidate_nodes.withColumn("tree", tree), ["prefix", "length"]
    )
    # A parent node contains all of its children's items, so the shortest prefix has the lowest pivot.
    pivots = ", ".join(
        f"coalesce(min(if(tree = {tree_id}, pivot, NULL)), -1 - item)"
        for tree_id in range(config.trees)
    )
    return item_nodes.groupBy("item").agg(expr(f"array({pivots})").alias("pivots"))


def _build_sorted_paths(items: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Build and sort each item's ``path`` in each tree: the tree id followed by its hashes, two bytes each."""
    bytes_per_tree = 2 * config.depth
    paths = (
        f"concat(X'{tree_id:04X}', substring(signature, {1 + tree_id * bytes_per_tree}, {bytes_per_tree}))"
        for tree_id in range(config.trees)
    )
    entries = items.selectExpr("item", f"explode(array({', '.join(paths)})) AS path")
    return entries.repartitionByRange("path", "item").sortWithinPartitions("path")


def _filter_by_shared_prefix(
    batches: Iterator[pa.RecordBatch], depth: int, min_prefix_len: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows that share a prefix of at least ``min_prefix_len`` hashes with an adjacent row.

    The first and last rows of a batch are always kept, since their neighbours may be in another batch.
    """
    for batch in batches:
        paths = batch["path"].cast(pa.binary(2 + 2 * depth))
        path_parts = np.frombuffer(
            paths.buffers()[1], np.uint16, len(paths) * (1 + depth)
        ).reshape(-1, 1 + depth)
        common_prefix_lens = (
            np.logical_and.accumulate(path_parts[1:] == path_parts[:-1], axis=1).sum(
                axis=1
            )
            - 1
        )
        match_lens = np.maximum(
            np.append(depth, common_prefix_lens), np.append(common_prefix_lens, depth)
        )
        yield batch.filter(match_lens >= min_prefix_len)
