"""Query wrappers that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tramline.quality import equipment, schedules, telemetry
from tramline.schemas import GTFS_TABLES
from tramline.sources.dataset import load, load_telemetry
from tramline.sources.feed_files import FeedFiles
from tramline.sources.scratch import new_scratch_path


def telemetry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required-field and value-range violations per ingest date."""
    output_dir = new_scratch_path(spark, "validation")
    return telemetry.validate_telemetry(
        load_telemetry(spark, data_dir),
        f"{output_dir}/clean",
        f"{output_dir}/quarantine",
    )


def telemetry_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages and conflicting readings for the same vehicle and second."""
    return telemetry.find_key_conflicts(load_telemetry(spark, data_dir))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile telemetry ingestion lag per ingest hour."""
    return telemetry.profile_ingest_lag(load_telemetry(spark, data_dir))


def delay_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the three delay classification rules per route."""
    return telemetry.compare_delay_rules(load_telemetry(spark, data_dir))


def vehicle_sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fault rates for each vehicle's clock, position, speed and occupancy sensors."""
    return equipment.compute_sensor_health(load_telemetry(spark, data_dir))


def unlisted_route_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported route ids that appear in no schedule, along with their probable matches."""
    return equipment.find_unlisted_routes(
        load_telemetry(spark, data_dir), load(spark, data_dir, "feed_routes")
    )


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps during which vehicles were reporting, and classify each as an outage or a late upload."""
    return equipment.detect_outages(load_telemetry(spark, data_dir))


def gtfs_snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed snapshot for missing files, missing columns and records with the wrong field count."""
    return schedules.validate_snapshots(
        FeedFiles.in_table(load(spark, data_dir, "feed_files"))
    )


def schedule_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key integrity violations in every schedule snapshot."""
    return schedules.find_integrity_violations(
        **{table: load(spark, data_dir, f"feed_{table}") for table in GTFS_TABLES}
    )
