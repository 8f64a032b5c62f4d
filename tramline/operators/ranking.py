"""Select and rank rows within groups of any size, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    row_number,
    struct,
    when,
)

# Maximum number of distinct values in one window partition.
_VALUES_PER_BLOCK = 1 << 18
_NUM_RANK_BUCKETS = 64


def select_max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the ``order_cols`` of each key's highest row when ordered by those columns. Nulls sort lowest.

    Unlike a ranking window, an aggregate reduces hot keys on the map side.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Compute nearest-rank percentiles of integers per key: rank ``ceil(percent / 100 * n)``, with no interpolation.

    Null values are excluded from ``n``; null keys form groups. Rows are first aggregated into a histogram of
    ``value_col`` and ``count``, on which ``extra_aggs`` are also evaluated. Cumulative counts are computed across
    blocks of values and then within each block, so even a key with all-distinct values is spread across tasks.
    ``weight`` names an optional column of row weights; by default each row counts once.
    """
    histogram = (
        df.groupBy(*keys, value_col)
        .agg((F.sum(weight) if weight else count("*")).alias("count"))
        .withColumns(
            {
                "_block": struct(
                    *keys, floor(col(value_col) / _VALUES_PER_BLOCK).alias("_number")
                ),
                "_counted": when(col(value_col).isNotNull(), col("count")).otherwise(0),
            }
        )
    )
    key_window = Window.partitionBy(*(f"_block.{key}" for key in keys))
    block_offsets = (
        histogram.groupBy("_block")
        .agg(F.sum("_counted").alias("_size"))
        .select(
            "_block",
            (
                F.sum("_size").over(key_window.orderBy("_block._number")) - col("_size")
            ).alias("_before"),
            F.sum("_size").over(key_window).alias("_total"),
        )
    )
    block_running_count = F.sum("_counted").over(
        Window.partitionBy("_block").orderBy(value_col)
    )
    percentile_aggs = [
        expr(
            f"min(`{value_col}`) FILTER (WHERE 100 * (_before + _within) >= {percent} * _total) AS `{name}`"
        )
        for name, percent in percentiles.items()
    ]
    cumulative_histogram = histogram.withColumn("_within", block_running_count).join(
        block_offsets, "_block"
    )
    return cumulative_histogram.groupBy(*keys).agg(*percentile_aggs, *extra_aggs)


def with_dense_rank(df: DataFrame, fraction_col: str, rank_col: str) -> DataFrame:
    """Add a global dense rank, ordered descending by a fraction between 0 and 1.

    Distinct fractions are ranked within buckets, then offset by the number of values in all higher buckets.
    """
    bucketed = (
        df.select(fraction_col)
        .distinct()
        .withColumn("band", floor(col(fraction_col) * _NUM_RANK_BUCKETS))
    )
    bucket_offsets = (
        bucketed.groupBy("band")
        .count()
        .selectExpr("band AS source", "count", "explode(sequence(0, band)) AS band")
        .groupBy("band")
        .agg(expr("sum(if(source > band, count, 0)) AS higher"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("band").orderBy(desc(fraction_col))
    )
    ranks = bucketed.join(bucket_offsets, "band").select(
        fraction_col, (col("higher") + rank_in_bucket).cast("int").alias(rank_col)
    )
    return df.join(ranks, fraction_col).select(*df.columns, rank_col)
