"""Schedule report queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tramline.schedule import history, journeys, service, timetable
from tramline.sources.dataset import load, load_telemetry
from tramline.sources.parquet import read_table
from tramline.sources.scratch import new_scratch_path


def route_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route dimension with validity ranges."""
    path = new_scratch_path(spark, "route-versions")
    history.publish_route_versions(load(spark, data_dir, "feed_routes"), path)
    return read_table(spark, path, history.ROUTE_VERSION_SCHEMA)


def trip_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added, removed or changed between consecutive snapshots."""
    return history.detect_trip_changes(load(spark, data_dir, "feed_trips"))


def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each service runs in the coming year."""
    return service.service_days(load(spark, data_dir, "feed_calendar"))


def scheduled_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled trips per route and date, using the schedule in effect on that date."""
    trips = load(spark, data_dir, "feed_trips")
    calendar = load(spark, data_dir, "feed_calendar")
    return service.scheduled_trips(trips, calendar)


def scheduled_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each route and date as scheduled, observed or both."""
    trips = load(spark, data_dir, "feed_trips")
    calendar = load(spark, data_dir, "feed_calendar")
    return service.scheduled_vs_observed(
        load_telemetry(spark, data_dir), trips, calendar
    )


def timetable_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare punctuality in the weeks before and after a route's trip count changed."""
    return service.compute_change_impact(
        load_telemetry(spark, data_dir), load(spark, data_dir, "feed_trips")
    )


def dated_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the departure timestamps per trip, timing point and date to scratch storage and read them back."""
    tables = (
        load(spark, data_dir, f"feed_{table}")
        for table in ("trips", "calendar", "stop_times", "time_zones")
    )
    path = new_scratch_path(spark, "timetable")
    timetable.publish_timetable(timetable.build_timetable(*tables), path)
    return timetable.read_timetable(spark, path)


def timetable_journey_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily travel times from each feed's busiest stop to all other stops, starting at 07:00."""
    return journeys.compute_journey_times(dated_timetable(spark, data_dir))
