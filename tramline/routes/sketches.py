"""Weekly estimates from mergeable sketches. A null ``route_id`` in the results marks the network-wide row."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tramline.functions.timekeys import week_start
from tramline.operators.telemetry import filter_timed_observations
from tramline.sources.lake import SERVICE_DATE_PARTITION_COLUMNS
from tramline.sources.parquet import read_table, replace_partitions

_SKETCH_SCHEMA = {
    "route_id": "string",
    "service_date": "date",
    "observations": "bigint",
    "vehicles": "binary",
}
# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error below 1%.
_REGISTER_BITS = 14


def store_vehicle_sketches(telemetry: DataFrame, path: str) -> None:
    """Write an HLL sketch of vehicle ids per route and date, overwriting the date partitions in the input."""
    # Hash the ids first because the sketch ignores empty strings.
    vehicle_sketch = hll_sketch_agg(xxhash64("vehicle_id"), _REGISTER_BITS)
    by_route_day = filter_timed_observations(
        telemetry, "vehicle_id", "route_id"
    ).groupBy("route_id", "service_date")
    sketches = by_route_day.agg(
        count("*").alias("observations"), vehicle_sketch.alias("vehicles")
    )
    replace_partitions(sketches, path, SERVICE_DATE_PARTITION_COLUMNS)


def estimate_weekly_active_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct vehicles per week using only the stored sketches."""
    return _group_by_week(read_table(spark, path, _SKETCH_SCHEMA)).agg(
        F.sum("observations").alias("observations"),
        hll_sketch_estimate(hll_union_agg("vehicles")).alias("approx_vehicles"),
    )


def estimate_weekly_delay_quantiles(
    telemetry: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate weekly median and tail delays with a relative rank error of at most ``rank_error``."""
    quantiles = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}
    # Merged sketches can exceed their nominal error of 1 / accuracy, so target a quarter of ``rank_error``.
    estimates = percentile_approx(
        "delay_seconds", list(quantiles.values()), round(4 / rank_error)
    )
    return _group_by_week(
        filter_timed_observations(telemetry, "route_id", "delay_seconds")
    ).agg(
        count("*").alias("observations"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _group_by_week(df: DataFrame) -> GroupedData:
    weekly = df.withColumn("week_start", week_start(col("service_date")))
    return weekly.groupingSets(
        [["week_start", "route_id"], ["week_start"]], "week_start", "route_id"
    )
