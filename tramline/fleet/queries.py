"""Fleet report queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tramline.fleet import peers, runs, trips, usage
from tramline.schedule.queries import dated_timetable
from tramline.sources.dataset import load_telemetry


def vehicle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's runs with their delay statistics."""
    return runs.vehicle_runs(load_telemetry(spark, data_dir))


def knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often a late arrival propagates to the vehicle's next run, per route."""
    return runs.compute_delay_propagation(load_telemetry(spark, data_dir))


def vehicle_standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals in which a vehicle was stationary for at least three minutes."""
    return runs.detect_standstills(load_telemetry(spark, data_dir))


def time_weighted_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly route metrics weighted by time rather than report count."""
    return usage.compute_time_weighted_performance(load_telemetry(spark, data_dir))


def peak_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of vehicles concurrently in service per route and day."""
    return usage.compute_peak_fleet(load_telemetry(spark, data_dir))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance driven per vehicle and day."""
    return usage.compute_daily_distance(load_telemetry(spark, data_dir))


def chronic_delay_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's delay with that of its peers."""
    return peers.compare_vehicle_delay_to_peers(load_telemetry(spark, data_dir))


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle bunching rate per route and hour."""
    return peers.compute_bunching(load_telemetry(spark, data_dir))


def chronic_delay_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-day counts for each observed scheduled trip and for runs that match no trip."""
    return trips.summarize_trip_lateness(
        load_telemetry(spark, data_dir), dated_timetable(spark, data_dir)
    )
