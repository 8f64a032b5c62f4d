"""Delay distributions and correlations by route."""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    map_from_entries,
    posexplode,
    size,
    sqrt,
    struct,
    try_divide,
)

from tramline.functions.measures import correlation
from tramline.functions.readings import has_valid_occupancy, has_valid_speed, has_values
from tramline.operators.ranking import exact_percentiles
from tramline.routes.trends import compute_daily_delays
from tramline.session import repartition_evenly

THRESHOLDS = (0, 60, 120, 180, 300, 600)


def compute_delay_percentiles(telemetry: DataFrame) -> DataFrame:
    """Compute the exact percentiles, minimum, maximum and sample standard deviation of delay per route."""
    percentiles = {
        f"p{percentile}_delay": percentile for percentile in (50, 90, 95, 99)
    }
    # Decimal sums are exact, which avoids catastrophic cancellation in the variance formula.
    weighted_delay = col("delay_seconds").cast("decimal(10)") * col("count")
    n = F.sum("count")
    total = F.sum(weighted_delay)
    sum_squares = F.sum(weighted_delay * col("delay_seconds"))
    variance = try_divide((n * sum_squares - total * total).cast("double") / n, n - 1)
    return exact_percentiles(
        telemetry.where(has_values("delay_seconds")),
        ["route_id"],
        "delay_seconds",
        percentiles,
        n.alias("observations"),
        F.min("delay_seconds").alias("min_delay"),
        F.max("delay_seconds").alias("max_delay"),
        sqrt(variance).alias("stddev_delay"),
    ).select(
        "route_id",
        "observations",
        "min_delay",
        *percentiles,
        "max_delay",
        "stddev_delay",
    )


def compute_punctuality_by_threshold(
    telemetry: DataFrame, thresholds: Iterable[int] = THRESHOLDS
) -> DataFrame:
    """Compute the bucket count, cumulative count and on-time share per route and delay threshold."""
    upper_bounds = sorted(set(thresholds))
    cumulative_counts = array(
        *(count_if(col("delay_seconds") <= bound) for bound in upper_bounds)
    )
    counts = telemetry.groupBy("route_id").agg(
        count("*").alias("rows"), cumulative_counts.alias("counts")
    )
    return counts.select(
        "*", posexplode(lit(upper_bounds)).alias("band", "threshold_seconds")
    ).selectExpr(
        "route_id",
        "threshold_seconds",
        "counts[band] - coalesce(get(counts, band - 1), 0) AS in_band",
        "counts[band] AS within_threshold",
        "counts[band] / rows AS pct_on_time",
    )


def compute_sensor_correlations(telemetry: DataFrame) -> DataFrame:
    """Compute pairwise delay, speed and occupancy correlations per route, using rows where all three are valid."""
    columns = {"delay": "delay_seconds", "speed": "speed_kmh", "occupancy": "occupancy"}
    correlations = [
        correlation(columns[a], columns[b]).alias(f"corr_{a}_{b}")
        for a, b in combinations(columns, 2)
    ]
    is_valid = (
        has_values("route_id", "delay_seconds")
        & has_valid_speed()
        & has_valid_occupancy()
    )
    return (
        telemetry.where(is_valid)
        .groupBy("route_id")
        .agg(count("*").alias("observations"), *correlations)
    )


def compute_route_delay_correlations(
    telemetry: DataFrame,
    routes: DataFrame,
    min_days: int = 5,
    routes_per_block: int = 128,
) -> DataFrame:
    """Compute the correlation matrix of daily route delays within each feed, one row per route pair.

    The output is inherently quadratic in a feed's route count. Each route is first aggregated to one row, and
    the matrix is split into tiles of about ``routes_per_block`` squared to spread large feeds across the cluster.
    """
    delay_series = (
        compute_daily_delays(telemetry)
        .groupBy("route_id")
        .agg(map_from_entries(collect_list(struct("day", "delay"))).alias("series"))
        .where(size("series") >= min_days)
    )
    feed_routes = (
        routes.where(has_values("route_id")).select("feed_id", "route_id").distinct()
    )
    block_counts = feed_routes.groupBy("feed_id").agg(
        ceil(count("*") / routes_per_block).alias("blocks")
    )
    feed_series = feed_routes.join(block_counts, "feed_id").join(
        delay_series, "route_id"
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return feed_series.selectExpr(
            "feed_id",
            f"route_id AS route_{suffix}",
            f"series AS series_{suffix}",
            f"pmod(xxhash64(route_id), blocks) AS block_{suffix}",
            f"explode(sequence(0, blocks - 1)) AS block_{other_suffix}",
        )

    tile_key = ["feed_id", "block_a", "block_b"]
    paired_delays = expr(
        "map_values(map_zip_with(series_a, series_b, (day, a, b) -> struct(a, b)))"
    )
    return (
        repartition_evenly(build_join_side("a", "b"), *tile_key)
        .join(build_join_side("b", "a"), tile_key)
        .where("route_a < route_b")
        .select(*tile_key, "route_a", "route_b", inline(paired_delays).alias("a", "b"))
        .where(has_values("a", "b"))
        .groupBy(*tile_key, "route_a", "route_b")
        .agg(
            count("*").alias("common_days"), correlation("a", "b").alias("correlation")
        )
        .where(col("common_days") >= min_days)
        .drop("block_a", "block_b")
    )
