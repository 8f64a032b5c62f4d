"""The dated timetable: absolute departure timestamps per trip, timing point and service date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_timestamp,
    month,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

from tramline.functions.gtfs import parse_sequence, parse_time
from tramline.functions.readings import has_values
from tramline.functions.timekeys import HOUR, LOCAL_TIME_ZONE
from tramline.operators.ranking import select_max_per_key
from tramline.schedule.service import (
    expand_effective_dates,
    expand_trips_by_service_date,
)
from tramline.schemas import SNAPSHOT_SCHEMA
from tramline.session import shuffled
from tramline.sources import parquet
from tramline.sources.lake import SERVICE_DATE_PARTITION_COLUMNS
from tramline.sources.scratch import materialize

TIMETABLE_SCHEMA = {
    "feed_id": "string",
    "service_date": "date",
    "trip_id": "string",
    "stop_sequence": "int",
    "route_id": "string",
    "direction_id": "int",
    "stop_id": "string",
    "departure_seconds": "int",
    "departs_at": "timestamp",
}
FEED_DAY_KEY = ["feed_id", "service_date"]
DATED_TRIP_KEY = [*FEED_DAY_KEY, "trip_id"]

# IANA names missing from Java's zone IDs, mapped to their equivalent zones.
_TIME_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def build_timetable(
    trips: DataFrame,
    calendar: DataFrame,
    stop_times: DataFrame,
    time_zones: DataFrame,
    default_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Build each trip's stop times per service date from the trips, calendar and stop times snapshots in effect.

    Trips and stop times are deduplicated within a snapshot, keeping the last valid line. Times are measured from
    noon minus 12 hours in the feed's time zone, which is not midnight on DST transition days. Feeds without a known
    time zone fall back to ``default_zone``.
    """
    active_trips = expand_trips_by_service_date(
        trips, calendar, "line_no", "direction_id"
    )
    dated_trips = select_max_per_key(
        active_trips, DATED_TRIP_KEY, ["line_no", "route_id", "direction_id"]
    ).drop("line_no")

    parsed = stop_times.withColumns(
        {
            "stop_sequence": parse_sequence(col("stop_sequence")),
            "departure_seconds": parse_time(col("departure_time")),
        }
    )
    valid_stop_times = parsed.where(
        has_values("trip_id", "stop_id", "stop_sequence", "departure_seconds")
    )
    deduped_stop_times = select_max_per_key(
        valid_stop_times,
        [*SNAPSHOT_SCHEMA, "trip_id", "stop_sequence"],
        ["line_no", "stop_id", "departure_seconds"],
    )

    day = col("service_date")
    zone = _validated_time_zone(trips.sparkSession, default_zone)
    noon = make_timestamp(
        year(day), month(day), F.day(day), lit(12), lit(0), lit(0), zone
    )
    service_days = expand_effective_dates(stop_times, trips).join(
        time_zones.select("feed_id", "time_zone"), "feed_id", "left"
    )
    service_days = materialize(
        service_days.withColumn("day_start", unix_seconds(noon) - 12 * HOUR),
        "service-days",
    )
    return (
        dated_trips.join(shuffled(service_days), FEED_DAY_KEY)
        .join(shuffled(deduped_stop_times), [*SNAPSHOT_SCHEMA, "trip_id"])
        .withColumn(
            "direction_id",
            expr("CASE direction_id WHEN '0' THEN 0 WHEN '1' THEN 1 END"),
        )
        .withColumn(
            "departs_at", timestamp_seconds(col("day_start") + col("departure_seconds"))
        )
        .select(*TIMETABLE_SCHEMA)
    )


def publish_timetable(timetable: DataFrame, path: str) -> None:
    parquet.replace_table(timetable, path, SERVICE_DATE_PARTITION_COLUMNS)


def read_timetable(spark: SparkSession, path: str) -> DataFrame:
    return parquet.read_table(spark, path, TIMETABLE_SCHEMA)


def _validated_time_zone(spark: SparkSession, default_zone: str) -> Column:
    """Resolve ``time_zone`` if it is an IANA name, otherwise return ``default_zone``.

    Without this check, Spark would also accept offsets and abbreviations such as ``PST``.
    """
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zone = col("time_zone")
    resolved_zone = when(
        expr(f"time_zone IN {tuple(sorted(zone_ids))}") & ~zone.startswith("SystemV/"),
        zone,
    )
    for alias, canonical_zone in _TIME_ZONE_ALIASES.items():
        resolved_zone = resolved_zone.when(zone == alias, canonical_zone)
    return resolved_zone.otherwise(default_zone)
