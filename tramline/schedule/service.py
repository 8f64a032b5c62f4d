"""Daily scheduled service and its comparison with vehicle telemetry."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from tramline.functions.gtfs import parse_date
from tramline.functions.measures import sum_if, sum_columns
from tramline.functions.readings import has_values
from tramline.operators.snapshots import get_latest_records, build_snapshot_sequence
from tramline.operators.telemetry import compute_daily_totals, filter_timed_observations
from tramline.schemas import SNAPSHOT_SCHEMA, WEEKDAYS
from tramline.session import shuffled


def service_days(calendar: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Return the service dates in each feed's latest calendar, starting from that snapshot's date."""
    last_date = date_add("ingestion_date", horizon_days - 1)
    return _expand_service_dates(
        get_latest_records(calendar).withColumn("last_date", last_date)
    )


def expand_trips_by_service_date(
    trips: DataFrame, calendar: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per trip record and ``service_date`` on which it runs, up to the latest trips snapshot.

    Each date uses the feed's latest trips and calendar snapshots as of that date, resolved independently.
    ``extra_columns`` lists additional trip columns to keep.
    """
    periods = _compute_effective_periods(calendar, _date_bound(trips, F.max))
    services = _expand_service_dates(
        calendar.join(shuffled(periods), list(SNAPSHOT_SCHEMA))
    )
    services = services.join(
        shuffled(expand_effective_dates(trips, trips)), ["feed_id", "service_date"]
    )
    return (
        trips.where(has_values("trip_id", "route_id"))
        .join(shuffled(services), [*SNAPSHOT_SCHEMA, "service_id"])
        .select(
            "feed_id",
            "route_id",
            "service_date",
            "service_id",
            "trip_id",
            *extra_columns,
        )
    )


def expand_effective_dates(records: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row per snapshot and ``service_date`` on which it is in effect, up to the latest trips snapshot."""
    periods = _compute_effective_periods(records, _date_bound(trips, F.max))
    return periods.select(
        *SNAPSHOT_SCHEMA,
        explode(sequence("ingestion_date", "last_date")).alias("service_date"),
    )


def scheduled_trips(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count distinct scheduled trips and services per feed, route and date."""
    route_days = expand_trips_by_service_date(trips, calendar).groupBy(
        "feed_id", "route_id", "service_date"
    )
    return route_days.agg(
        count_distinct("trip_id").alias("scheduled_trips"),
        count_distinct("service_id").alias("services"),
    )


def scheduled_vs_observed(
    telemetry: DataFrame, trips: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Classify each route and date within the trips snapshots' date range as scheduled, observed or both."""
    route_day_key = ["route_id", "service_date"]
    in_date_range = col("service_date").between(
        _date_bound(trips, F.min), _date_bound(trips, F.max)
    )
    per_vehicle = (
        filter_timed_observations(telemetry, "route_id")
        .where(in_date_range)
        .groupBy(*route_day_key, "vehicle_id")
    )
    observed = per_vehicle.count().selectExpr(
        *route_day_key,
        "0L AS scheduled_trips",
        "count AS observations",
        "nvl2(vehicle_id, 1L, 0L) AS vehicles",
    )
    scheduled = scheduled_trips(trips, calendar).selectExpr(
        *route_day_key, "scheduled_trips", "0L", "0L"
    )
    status = (
        when(col("observations") == 0, "NOT_OBSERVED")
        .when(col("scheduled_trips") == 0, "NOT_SCHEDULED")
        .otherwise("BOTH")
    )
    return (
        observed.union(scheduled)
        .groupBy(*route_day_key)
        .agg(*sum_columns("scheduled_trips", "observations", "vehicles"))
        .withColumn("status", status)
    )


def detect_timetable_changes(trips: DataFrame) -> DataFrame:
    """Find the snapshots in which a route's trip count differs from the feed's previous snapshot."""
    route_window = Window.partitionBy("feed_id", "route_id").orderBy("ingestion_date")
    in_previous_snapshot = lag("ingestion_date").over(route_window) == col(
        "previous_date"
    )
    return (
        trips.where(has_values("trip_id", "route_id"))
        .groupBy(*SNAPSHOT_SCHEMA, "route_id")
        .agg(count_distinct("trip_id").alias("trips_after"))
        .join(build_snapshot_sequence(trips), list(SNAPSHOT_SCHEMA))
        .withColumn(
            "trips_before",
            when(in_previous_snapshot, lag("trips_after").over(route_window)),
        )
        .where("trips_before != trips_after")
        .selectExpr(
            "feed_id",
            "route_id",
            "ingestion_date AS change_date",
            "trips_before",
            "trips_after",
        )
    )


def compute_change_impact(
    telemetry: DataFrame, trips: DataFrame, days: int = 7
) -> DataFrame:
    """Compute route punctuality before and after each timetable change. The change date counts as after."""
    changes = detect_timetable_changes(trips)
    offsets = changes.withColumn("offset", explode(sequence(lit(-days), lit(days - 1))))
    periods = {"before": col("offset") < 0, "after": col("offset") >= 0}

    def build_period_metrics(
        name: str, value_column: str, denominator: str | None = None
    ) -> list[Column]:
        def build_metric(in_period: Column) -> Column:
            return (
                try_divide(
                    sum_if(in_period, value_column), sum_if(in_period, denominator)
                )
                if denominator
                else sum_if(in_period, value_column)
            )

        return [
            build_metric(in_period).alias(f"{name}_{period}")
            for period, in_period in periods.items()
        ]

    return (
        offsets.withColumn("service_date", date_add("change_date", "offset"))
        .join(
            compute_daily_totals(telemetry, "route_id"),
            ["route_id", "service_date"],
            "left",
        )
        .fillna({"total_observations": 0})
        .groupBy(*changes.columns)
        .agg(
            *build_period_metrics("observations", "total_observations"),
            *build_period_metrics(
                "avg_delay", "delay_seconds_sum", "delay_seconds_count"
            ),
            *build_period_metrics("pct_on_time", "on_time_count", "total_observations"),
        )
    )


def _date_bound(records: DataFrame, agg_func: Callable[[str], Column]) -> Column:
    return records.agg(agg_func("ingestion_date")).scalar()


def _compute_effective_periods(records: DataFrame, end_date: Column) -> DataFrame:
    """Return each snapshot with the ``last_date`` on which it is in effect for its feed, capped at ``end_date``."""
    last_date = least(date_sub("next_date", 1), end_date).alias("last_date")
    return (
        build_snapshot_sequence(records)
        .select(*SNAPSHOT_SCHEMA, last_date)
        .where("ingestion_date <= last_date")
    )


def _expand_service_dates(calendar: DataFrame) -> DataFrame:
    """Return the distinct dates on which services run, from each record's ``ingestion_date`` to its ``last_date``.

    The range is clamped before it is exploded, so a service that runs until 2099 costs no more than others.
    """
    parsed = calendar.withColumns(
        {name: parse_date(col(name)) for name in ("start_date", "end_date")}
    )
    range_start = greatest("start_date", "ingestion_date")
    range_end = least("end_date", "last_date")
    has_valid_range = has_values("service_id", "start_date", "end_date") & (
        range_start <= range_end
    )
    return (
        parsed.withColumn(
            "service_date",
            explode(when(has_valid_range, sequence(range_start, range_end))),
        )
        .where(get(array(*WEEKDAYS), weekday("service_date")) == "1")
        .select("feed_id", "service_id", "service_date")
        .distinct()
    )
