"""Query wrappers for the streaming jobs. Each replays a data directory into scratch storage and returns the output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from tramline.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, ROUTE_PERFORMANCE_SCHEMA
from tramline.sources.dataset import (
    TABLES,
    load,
    load_telemetry,
    message_source,
    table_path,
)
from tramline.sources.lake import read_raw_telemetry
from tramline.sources.parquet import read_table, stream_table
from tramline.sources.scratch import new_scratch_path
from tramline.streaming import board, feeds, ingest, routes, transitions, vehicles


def telemetry_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source message, captured unchanged."""
    return read_table(
        spark,
        _run_until_caught_up(ingest.start_capture, spark, data_dir),
        ENVELOPE_SCHEMA,
    )


def telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw telemetry written by the ingest job."""
    return read_raw_telemetry(
        spark, _run_until_caught_up(ingest.start_ingest, spark, data_dir)
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated observations."""
    path = _run_until_caught_up(ingest.start_deduplication, spark, data_dir)
    return (
        ingest.deduplicated_table(path)
        .read(spark)
        .select(*MESSAGE_SCHEMA, "event_time")
    )


def stream_route_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message enriched with its route's agency, names and mode."""
    path = _run_until_caught_up(
        ingest.start_enrichment, spark, data_dir, load(spark, data_dir, "feed_routes")
    )
    return read_table(spark, path, ingest.ENRICHED_SCHEMA)


def stream_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly route rollup, computed directly from the message stream."""
    path = _run_until_caught_up(routes.start_rollup, spark, data_dir)
    return routes.rollup_table(path).read(spark).select(*ROUTE_PERFORMANCE_SCHEMA)


def stream_disruption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute sliding windows in which most of a route's reports show a severe delay."""
    return (
        routes.alert_table(_run_until_caught_up(routes.start_alerts, spark, data_dir))
        .read(spark)
        .select(*routes.ALERT_SCHEMA)
    )


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's live hourly delay with its historical baseline for that hour of day."""
    path = _run_until_caught_up(
        routes.start_deviations, spark, data_dir, load_telemetry(spark, data_dir)
    )
    return routes.deviation_table(path).read(spark).select(*routes.DEVIATION_SCHEMA)


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest position, delay and load."""
    path = _run_until_caught_up(vehicles.start_vehicle_state, spark, data_dir)
    return vehicles.state_table(path).read(spark).select(*vehicles.VEHICLE_STATE_SCHEMA)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's service sessions."""
    path = _run_until_caught_up(vehicles.start_sessions, spark, data_dir)
    return vehicles.session_table(path).read(spark).select(*vehicles.SESSION_SCHEMA)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's transitions between on time, minor delay and severe delay."""
    path = _run_until_caught_up(transitions.start_status_changes, spark, data_dir)
    return (
        transitions.change_table(path)
        .read(spark)
        .select(*transitions.STATUS_CHANGE_SCHEMA)
    )


def stream_delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each severe-delay report with its recovery time, if the vehicle was back on time within an hour."""
    path = _run_until_caught_up(transitions.start_recoveries, spark, data_dir)
    return (
        transitions.recovery_table(path)
        .read(spark)
        .select(*transitions.RECOVERY_SCHEMA)
    )


def live_route_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's current vehicles and their delay against the baseline, quarantining invalid messages."""
    static_inputs = load_telemetry(spark, data_dir), load(
        spark, data_dir, "feed_routes"
    )
    path = _run_until_caught_up(
        board.start_route_board,
        spark,
        data_dir,
        *static_inputs,
        new_scratch_path(spark, "quarantine"),
    )
    return board.read_board(spark, path)


def stream_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's status, including its latest usable archive."""
    scratch_dir = new_scratch_path(spark, "stream")
    archives = stream_table(
        spark, table_path(data_dir, "feed_archives"), TABLES["feed_archives"]
    )
    feeds.start_feed_status_stream(
        archives, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint", interval=None
    ).awaitTermination()
    return (
        feeds.feed_status_table(f"{scratch_dir}/table")
        .read(spark)
        .select(*feeds.FEED_STATUS_SCHEMA)
    )


def _run_until_caught_up(
    start_job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    *job_args: object,
) -> str:
    """Run a streaming job over all available messages and return the path of its output table."""
    scratch_dir = new_scratch_path(spark, "stream")
    path = f"{scratch_dir}/table"
    start_job(
        spark,
        message_source(data_dir),
        *job_args,
        path,
        f"{scratch_dir}/checkpoint",
        interval=None,
    ).awaitTermination()
    return path
