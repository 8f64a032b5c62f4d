"""Exact top-k inner product search, score-at-a-time over impact-ordered postings (Anh and Moffat, 2006).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one
shard's index for one block of queries. Neither side is broadcast or collected, and each shard emits at most k rows
per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tramline.session import register_pickle_by_value, repartition_evenly
from tramline.sources.scratch import materialize_with_count

register_pickle_by_value(__name__)

# Number of quantisation levels per sign for vector components.
_IMPACT_LEVELS = 48
# Fractions of the postings after which to check for early termination.
_CHECKPOINTS = (0.55, 0.65, 0.75, 0.85, 1.0)
# Stop reading postings once the top-k candidates number at most this fraction of the shard, or at most 2 * k.
_RESCORE_FRACTION = 0.1
# Smaller query blocks do not justify the cost of replicating a shard and rebuilding its index.
_MIN_BLOCK_SIZE = 1024
_INT64_MIN = np.iinfo(np.int64).min


def quantise(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or contains null, NaN or infinity."""
    scaled = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), scaled)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 8192,
    block_size: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` highest inner products per query.

    Both inputs need a ``vec_id`` and an integer ``vector``. Self-matches are excluded by id, and ties are broken by
    the lower id. Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Short or empty vectors are zero-padded. If either input is empty, the result is empty.
    The search raises an error if the scores could overflow 64 bits.
    """
    (queries, query_count), (vectors, vector_count) = _prepare_vectors(
        queries
    ), _prepare_vectors(vectors)
    num_shards = vector_count // shard_size + 1
    num_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = choose_block_count(query_count, block_size, num_shards, num_tasks)

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return repartition_evenly(replicated, "shard", "block").groupBy(
            "shard", "block"
        )

    candidates = (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            partition_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def choose_block_count(
    query_count: int, block_size: int, shards: int, tasks: int
) -> int:
    """Return the number of query blocks.

    Each block shuffles another copy of all vectors, so use full blocks unless that would leave tasks idle.
    """
    return max(
        query_count // block_size + 1,
        min(math.ceil(tasks / shards), query_count // _MIN_BLOCK_SIZE + 1),
    )


class ImpactIndex:
    """Inverted index over the rows of a matrix, with one postings segment per (dimension, quantisation level)."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        step = np.abs(values).max(initial=0) // _IMPACT_LEVELS + 1
        segments = (
            dimensions * (2 * _IMPACT_LEVELS + 1) + values // step + _IMPACT_LEVELS
        )
        order = segments.argsort(kind="stable")
        starts = np.flatnonzero(np.diff(segments[order], prepend=-1))
        self._postings = rows[order]
        self._sizes = np.diff(starts, append=order.size)
        self._dimensions = dimensions[order][starts]
        self._lows = np.minimum.reduceat(values[order], starts)
        self._highs = np.maximum.reduceat(values[order], starts)
        self.postings_read = 0

    def search(
        self, query: np.ndarray, k: int, allowed_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows in ``allowed_mask`` and their exact scores, breaking ties by lower row index.

        Segments are read in descending order of absolute impact, where impact is the maximum score contribution of
        any posting in the segment. A row's upper bound is its accumulated impact plus the highest remaining impact
        for each dimension in which it has not been seen. Once ``k`` rows are known to reach a threshold score, rows
        whose upper bound is below it can be pruned.
        """
        k = min(k, np.count_nonzero(allowed_mask))
        if not k:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        weights = query[self._dimensions]
        impacts = np.maximum(weights * self._lows, weights * self._highs)
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        cumulative_postings = np.append(0, self._sizes[order].cumsum())

        accumulators = np.zeros(len(self._vectors), np.int64)
        unseen_dim_counts = np.full(len(self._vectors), np.count_nonzero(query))
        segments_read = 0
        for end in cumulative_postings.searchsorted(
            cumulative_postings[-1] * np.array(_CHECKPOINTS)
        ):
            segments = np.sort(order[segments_read:end])
            segments_read = end
            rows = self._rows_of(segments)
            np.add.at(
                accumulators, rows, impacts[segments].repeat(self._sizes[segments])
            )
            unseen_dim_counts -= np.bincount(rows, minlength=unseen_dim_counts.size)

            top_rows = np.where(allowed_mask, accumulators, _INT64_MIN).argpartition(
                -k
            )[-k:]
            threshold = (self._vectors[top_rows] @ query).min()
            upper_bounds = accumulators + unseen_dim_counts * impacts[
                order[segments_read:]
            ].max(initial=0)
            candidates = np.flatnonzero(allowed_mask & (upper_bounds >= threshold))
            if candidates.size <= max(2 * k, _RESCORE_FRACTION * allowed_mask.size):
                break
        scores = self._vectors[candidates] @ query
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_indices], scores[top_indices]

    def _rows_of(self, segments: np.ndarray) -> np.ndarray:
        segment_mask = np.zeros(self._sizes.size, bool)
        segment_mask[segments] = True
        rows = self._postings[segment_mask.repeat(self._sizes)]
        self.postings_read += rows.size
        return rows


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    typed_vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_vectors = typed_vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return materialize_with_count(
        valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        num_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        )
        queries = _to_matrix(block, num_dims)
        vectors = _to_matrix(shard, num_dims)
        if (
            num_dims
            * math.prod(
                np.abs(matrix.astype(float)).max(initial=1)
                for matrix in (queries, vectors)
            )
            >= 2.0**63
        ):
            raise OverflowError(
                "the inner products of these vectors may not fit 64 bits"
            )

        index = ImpactIndex(vectors)
        ids = shard["vec_id"].to_numpy()
        for query_id, query in zip(block["vec_id"].to_numpy(), queries):
            rows, scores = index.search(query, k, ids != query_id)
            results.append([np.full(rows.size, query_id), ids[rows], scores])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(table), num_dims), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(num_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
