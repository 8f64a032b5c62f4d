"""Dashboard aggregates: performance by period, weekday, agency and mode, plus rider-weighted measures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    explode,
    expr,
    grouping,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from tramline.functions.delay import DEFAULT_DELAY_RULES
from tramline.functions.measures import (
    measure_aggregates,
    measures_from_totals,
    sum_if,
    merge_totals,
    partial_aggregates,
)
from tramline.functions.readings import has_valid_occupancy
from tramline.functions.timekeys import LOCAL_TIME_ZONE, week_start
from tramline.operators.snapshots import ROUTE_DETAILS, build_route_lookup
from tramline.operators.telemetry import (
    ROUTE_HOUR_KEY,
    compute_daily_totals,
    roll_up,
    filter_timed_observations,
    with_service_keys,
)
from tramline.schemas import GTFS_TABLES, ROUTE_PERFORMANCE_SCHEMA, WEEKDAYS
from tramline.sources.lake import SERVICE_DATE_PARTITION_COLUMNS
from tramline.sources.parquet import replace_table

MART_SCHEMA = {
    **ROUTE_PERFORMANCE_SCHEMA,
    "service_date": "date",
    "service_hour": "int",
    "snapshot_date": "date",
    **{detail: GTFS_TABLES["routes"][detail] for detail in ROUTE_DETAILS},
}


def compute_local_time_performance(
    telemetry: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Compute the hourly rollup in local time, with each hour's unshifted first and last event timestamps.

    When daylight saving time ends, both occurrences of the repeated hour are aggregated into one row.
    """
    return roll_up(
        with_service_keys(telemetry, time_zone),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def compute_period_performance(telemetry: DataFrame) -> DataFrame:
    """Compute route and network measures at DAY, WEEK and MONTH grain, weighting observations equally."""
    day = col("service_date")
    period_starts = {"DAY": day, "WEEK": week_start(day), "MONTH": trunc(day, "month")}
    period_map = create_map(
        *(lit(item) for entry in period_starts.items() for item in entry)
    )
    period_key = ["grain", "period_start"]
    return (
        compute_daily_totals(telemetry)
        .select("*", explode(period_map).alias(*period_key))
        .groupingSets([[*period_key, "route_id"], period_key], *period_key, "route_id")
        .agg((grouping("route_id") == 1).alias("all_routes"), *merge_totals())
        .select(*period_key, "all_routes", "route_id", *measures_from_totals())
    )


def build_week_heatmap(telemetry: DataFrame) -> DataFrame:
    """Pivot the on-time share by weekday for each route and hour of day. Weekdays without data are null."""
    weekday = F.weekday("service_date")
    on_time = DEFAULT_DELAY_RULES.on_time_flag()
    shares = [
        avg(when(weekday == index, on_time)).alias(name)
        for index, name in enumerate(WEEKDAYS)
    ]
    by_hour = filter_timed_observations(telemetry, "route_id").groupBy(
        "route_id", "service_hour"
    )
    return by_hour.agg(count("*").alias("observations"), *shares)


def compute_rider_weighted_delay(
    telemetry: DataFrame, crowding_threshold: int = 40
) -> DataFrame:
    """Compute delay and crowding per route and date, weighting each observation by occupancy."""
    total_riders = F.sum("occupancy")
    weighted_sums = {
        "rider_avg_delay_seconds": expr("sum(bigint(delay_seconds) * occupancy)"),
        "pct_riders_on_time": sum_if(DEFAULT_DELAY_RULES.is_on_time(), "occupancy"),
        "pct_riders_severe": sum_if(DEFAULT_DELAY_RULES.is_severe(), "occupancy"),
        "pct_riders_crowded": sum_if(
            col("occupancy") >= crowding_threshold, "occupancy"
        ),
    }
    return (
        filter_timed_observations(
            telemetry.where(has_valid_occupancy()), "route_id", "delay_seconds"
        )
        .groupBy("route_id", "service_date")
        .agg(
            count("*").alias("observations"),
            total_riders.alias("rider_observations"),
            *(
                try_divide(weighted_sum, total_riders).alias(name)
                for name, weighted_sum in weighted_sums.items()
            ),
        )
    )


def build_agency_mode_cube(telemetry: DataFrame, routes: DataFrame) -> DataFrame:
    """Build a cube of measures over agency, mode and date, with a subtotal flag for each dimension."""
    flags = {
        "agency_id": "all_agencies",
        "route_type": "all_types",
        "service_date": "all_dates",
    }
    flag_exprs = [
        (grouping(dimension) == 1).alias(flag) for dimension, flag in flags.items()
    ]
    return (
        with_service_keys(telemetry)
        .groupBy("route_id", "service_date")
        .agg(*partial_aggregates())
        .join(build_route_lookup(routes), "route_id", "left")
        .cube(*flags)
        .agg(*flag_exprs, *merge_totals())
        .select(*flags, *flags.values(), *measures_from_totals())
    )


def build_performance_mart(telemetry: DataFrame, routes: DataFrame) -> DataFrame:
    """Build the hourly rollup, enriched with route attributes as of the service date.

    The as-of join unions route snapshots with the hourly rows and forward-fills the latest snapshot on or before
    each date. Unlike a range join, this never compares every hour with every snapshot.
    """
    hourly_rollup = (
        with_service_keys(telemetry).groupBy(*ROUTE_HOUR_KEY).agg(*measure_aggregates())
    )
    route_snapshots = build_route_lookup(routes, by_date=True).select(
        "route_id",
        col("ingestion_date").alias("service_date"),
        struct(col("ingestion_date").alias("snapshot_date"), *ROUTE_DETAILS).alias(
            "record"
        ),
    )
    as_of_window = Window.partitionBy("route_id").orderBy("service_date")
    return (
        hourly_rollup.unionByName(route_snapshots, allowMissingColumns=True)
        .withColumn("known", F.max("record").over(as_of_window))
        .where("record IS NULL")
        .select(*hourly_rollup.columns, "known.*")
    )


def publish_mart(telemetry: DataFrame, routes: DataFrame, path: str) -> None:
    replace_table(
        build_performance_mart(telemetry, routes), path, SERVICE_DATE_PARTITION_COLUMNS
    )
