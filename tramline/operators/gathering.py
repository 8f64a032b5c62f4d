"""Partitioning helpers that let a chain of per-key transformations share a single shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, pmod, xxhash64

# Approximate number of rows a task can sort without spilling.
ROWS_PER_TASK = 1_000_000

_NUM_BUCKETS = 4096


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the equivalent of ``transform(df)``, where ``transform`` never combines rows with different keys.

    Rows are repartitioned by key once, so aggregations and windows that include the keys need no further shuffle.
    Skewed keys too large for one task are not repartitioned, so each step can aggregate and distribute them itself.
    ``df`` should be a scan of only the required columns, because its keys are counted in an extra pass.
    """
    bucket = pmod(xxhash64(*keys), _NUM_BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        total_rows // rows_per_task,
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_task + 2 * total_rows / _NUM_BUCKETS
    ]
    if not skewed_buckets:
        return transform(_repartition_by_key(df, keys, num_partitions))
    non_skewed = _repartition_by_key(
        df.where(~bucket.isin(skewed_buckets)), keys, num_partitions
    )
    return transform(non_skewed).unionByName(
        transform(df.where(bucket.isin(skewed_buckets)))
    )


def sort_partitions_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sort each partition by key so that long, repeated IDs compress well in the next shuffle."""
    # The single-element explode stops the optimizer from eliminating a sort that no result depends on.
    return (
        df.sortWithinPartitions(*keys)
        .withColumn("_once", explode(array(lit(0))))
        .drop("_once")
    )


def _repartition_by_key(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    return sort_partitions_by_key(df, *keys).repartition(num_partitions, *keys)
