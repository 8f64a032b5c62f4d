"""Pipeline stages as queries over a data directory. Stages that derive a column return it alongside its input."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from tramline.functions import gtfs, timekeys, wire
from tramline.functions.delay import DEFAULT_DELAY_RULES
from tramline.operators import telemetry
from tramline.operators.snapshots import get_latest_records
from tramline.plans import schedules
from tramline.schemas import GTFS_FILES, MESSAGE_SCHEMA
from tramline.sources import lake, parquet
from tramline.sources.archives import ARCHIVE_KEY_SCHEMA, list_members
from tramline.sources.dataset import load, load_telemetry, message_source, table_path
from tramline.sources.scratch import new_scratch_path
from tramline.sources.snapshot_paths import parse_path_keys
from tramline.streaming.ingest import start_ingest

# Use a fixed timestamp for audit columns so that stage output is comparable across runs.
FIXED_CLOCK = datetime(2025, 1, 1, 7, tzinfo=UTC)


# Messages to raw telemetry.


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload to a string."""
    return _load_messages(spark, data_dir).select(
        "message_id", wire.decode_payload(col("value")).alias("text")
    )


def parse_telemetry_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message and add its event time and live delay status."""
    return telemetry.parse_messages(_load_messages(spark, data_dir)).drop(
        "broker_time", "value"
    )


def flatten_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message into the columns of the message schema."""
    return telemetry.with_message_fields(_load_messages(spark, data_dir)).select(
        *MESSAGE_SCHEMA
    )


def live_delay_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delay using the streaming status rules."""
    return _load_with_derived_columns(
        spark, data_dir, "delay_seconds", delay_status=DEFAULT_DELAY_RULES.live_status()
    )


def stamp_ingest_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the partition columns from each ingestion time."""
    telemetry_df = telemetry.with_arrival_keys(load_telemetry(spark, data_dir))
    return telemetry_df.select("ingest_time", *lake.ARRIVAL_PARTITION_COLUMNS)


def sink_raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job once and return its output."""
    return _run_ingest(spark, data_dir, None)


def micro_batch_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job with a processing-time trigger until it catches up, and return its output."""
    return _run_ingest(spark, data_dir, "200 milliseconds")


# Raw telemetry to delay facts.


def scan_raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw telemetry input of the fact job."""
    return lake.read_reported_fields(spark, table_path(data_dir, "raw_telemetry"))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each epoch timestamp to an event time."""
    return _load_with_derived_columns(
        spark, data_dir, "timestamp", event_time=_event_time()
    )


def service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the service date from each timestamp."""
    return _load_with_derived_columns(
        spark, data_dir, "timestamp", service_date=timekeys.service_date(_event_time())
    )


def service_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the service hour from each timestamp."""
    return _load_with_derived_columns(
        spark, data_dir, "timestamp", service_hour=timekeys.service_hour(_event_time())
    )


def fact_delay_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delay using the fact table's status rules."""
    return _load_with_derived_columns(
        spark, data_dir, "delay_seconds", delay_status=DEFAULT_DELAY_RULES.fact_status()
    )


def is_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact table's ``is_delayed`` flag for each delay."""
    return _load_with_derived_columns(
        spark, data_dir, "delay_seconds", is_delayed=DEFAULT_DELAY_RULES.delayed_flag()
    )


def stamp_ingestion_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit timestamp assigned to each fact."""
    return _load_with_derived_columns(
        spark, data_dir, "timestamp", ingestion_ts=timekeys.run_timestamp(FIXED_CLOCK)
    )


def project_delay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay facts without writing them."""
    return telemetry.to_delay_facts(
        scan_raw_telemetry(spark, data_dir), clock=FIXED_CLOCK
    )


def sink_delay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the facts to a new table and return the row count per partition."""
    return (
        scan_delay_facts(spark, data_dir)
        .groupBy("service_date")
        .agg(count("*").alias("facts"))
    )


# Delay facts to route performance.


def scan_delay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts to a scratch table and read them back as input to the rollup."""
    path = new_scratch_path(spark, "facts")
    parquet.append_table(
        project_delay_facts(spark, data_dir), path, lake.SERVICE_DATE_PARTITION_COLUMNS
    )
    return lake.read_delay_facts(spark, path)


def date_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each timestamp's service date for the rollup."""
    formatted_date = timekeys.format_date(timekeys.service_date(_event_time()))
    return _load_with_derived_columns(
        spark, data_dir, "timestamp", service_date=formatted_date
    )


def hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each timestamp's service hour for the rollup."""
    formatted_hour = timekeys.format_hour(timekeys.service_hour(_event_time()))
    return _load_with_derived_columns(
        spark, data_dir, "timestamp", service_hour=formatted_hour
    )


def on_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rollup's on-time flag for each delay."""
    return _load_with_derived_columns(
        spark,
        data_dir,
        "delay_seconds",
        on_time_flag=DEFAULT_DELAY_RULES.on_time_flag(),
    )


def severe_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rollup's severe flag for each delay."""
    return _load_with_derived_columns(
        spark, data_dir, "delay_seconds", severe_flag=DEFAULT_DELAY_RULES.severe_flag()
    )


def route_hour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup's route-hour grouping keys."""
    return _aggregate_route_hours(spark, data_dir)


def total_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per route-hour, including those with null readings."""
    return _aggregate_route_hours(spark, data_dir, "total_observations")


def avg_delay_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean signed delay per route-hour."""
    return _aggregate_route_hours(spark, data_dir, "avg_delay_seconds")


def avg_speed_kmh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reported speed per route-hour."""
    return _aggregate_route_hours(spark, data_dir, "avg_speed_kmh")


def avg_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reported occupancy per route-hour."""
    return _aggregate_route_hours(spark, data_dir, "avg_occupancy")


def pct_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of on-time observations per route-hour."""
    return _aggregate_route_hours(spark, data_dir, "pct_on_time")


def pct_severe_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of severely delayed observations per route-hour."""
    return _aggregate_route_hours(spark, data_dir, "pct_severe_delay")


def sink_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup to a scratch table and read it back."""
    path = new_scratch_path(spark, "rollup")
    parquet.replace_table(
        telemetry.roll_up(project_delay_facts(spark, data_dir)),
        path,
        lake.SERVICE_DATE_PARTITION_COLUMNS,
    )
    return lake.read_route_performance(spark, path)


# Schedule archives to curated tables.


def select_feed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the GTFS files to ingest from each archive."""
    members_df = list_members(load(spark, data_dir, "feed_archives"), only=GTFS_FILES)
    return members_df.where("member IS NOT NULL").select(
        *ARCHIVE_KEY_SCHEMA, "member", "size_bytes"
    )


def land_gtfs_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each feed's latest archives, as a daily run does, and return the landing report."""
    latest_archives_df = get_latest_records(load(spark, data_dir, "feed_archives"))
    return schedules.land_archives(
        latest_archives_df, new_scratch_path(spark, "landing")
    )


def stamp_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the snapshot date from each landed file's path."""
    ingestion_date = parse_path_keys(concat(lit("/"), "file_path"))["ingestion_date"]
    return load(spark, data_dir, "feed_files").select(
        "file_path", ingestion_date.alias("ingestion_date")
    )


def parse_gtfs_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's start and end dates as raw strings and parsed dates."""
    raw_dates_df = load(spark, data_dir, "feed_calendar").selectExpr(
        "explode(array(start_date, end_date)) AS text"
    )
    return raw_dates_df.withColumn("parsed", gtfs.parse_date(col("text")))


def gtfs_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes from all snapshots, cast to the curated schema."""
    return _load_curated(spark, data_dir, "routes")


def gtfs_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops from all snapshots, cast to the curated schema."""
    return _load_curated(spark, data_dir, "stops")


def gtfs_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips from all snapshots, cast to the curated schema."""
    return _load_curated(spark, data_dir, "trips")


def gtfs_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service calendars from all snapshots, cast to the curated schema."""
    return _load_curated(spark, data_dir, "calendar")


def sink_gtfs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's latest stops and read them back."""
    return _round_trip_latest_snapshot(spark, data_dir, "stops")


def sink_gtfs_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's latest calendar, partitioned by snapshot date, and read it back."""
    return _round_trip_latest_snapshot(spark, data_dir, "calendar")


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "telemetry_messages")


def _event_time() -> Column:
    return timekeys.event_time(col("timestamp"))


def _load_with_derived_columns(
    spark: SparkSession, data_dir: str, source_column: str, **derived_columns: Column
) -> DataFrame:
    return (
        load_telemetry(spark, data_dir)
        .select(source_column)
        .withColumns(derived_columns)
    )


def _aggregate_route_hours(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    return telemetry.roll_up(project_delay_facts(spark, data_dir)).select(
        *telemetry.ROUTE_HOUR_KEY, *measures
    )


def _run_ingest(spark: SparkSession, data_dir: str, interval: str | None) -> DataFrame:
    scratch_lake = lake.Lake.scratch(spark)
    paths = scratch_lake.raw_telemetry, scratch_lake.checkpoint("ingest")
    query = start_ingest(
        spark, message_source(data_dir), *paths, interval, clock=FIXED_CLOCK
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return lake.read_raw_telemetry(spark, scratch_lake.raw_telemetry)


def _load_curated(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return schedules.to_curated(load(spark, data_dir, f"feed_{table}"), table)


def _round_trip_latest_snapshot(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    root = new_scratch_path(spark, "curated")
    schedules.write_curated(
        get_latest_records(_load_curated(spark, data_dir, table)), root, table
    )
    return schedules.read_curated(spark, root, table)
