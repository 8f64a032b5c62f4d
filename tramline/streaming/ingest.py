"""Streaming ingestion jobs that capture, parse, enrich, validate or deduplicate messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.readings import has_values
from tramline.functions.timekeys import HOUR, run_timestamp, service_date
from tramline.operators.snapshots import ROUTE_DETAILS, build_route_lookup
from tramline.operators.telemetry import (
    Labels,
    parse_messages,
    with_arrival_keys,
    with_labels,
)
from tramline.quality.messages import OK, with_verdicts
from tramline.schemas import (
    ENVELOPE_SCHEMA,
    GTFS_TABLES,
    MESSAGE_SCHEMA,
    RAW_TELEMETRY_SCHEMA,
)
from tramline.sources.lake import ARRIVAL_PARTITION_COLUMNS
from tramline.sources.messages import MessageFolder, MessageSource
from tramline.sources.scratch import materialize
from tramline.streaming.logs import EventLog
from tramline.streaming.runner import (
    DEFAULT_INTERVAL,
    BatchFunction,
    Sink,
    parquet_append_sink,
    for_each_batch,
    parsed_batch_sink,
    pass_over,
    subscribe,
)
from tramline.streaming.tables import LiveTable

ENRICHED_SCHEMA = {
    "message_id": "bigint",
    "vehicle_id": "string",
    "route_id": "string",
    "event_time": "timestamp",
    "delay_seconds": "int",
    "delay_status": "string",
    "route_known": "boolean",
    "feed_id": "string",
    **{column: GTFS_TABLES["routes"][column] for column in ROUTE_DETAILS},
}


def start_ingest(
    spark: SparkSession,
    source: MessageSource,
    raw_path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    clock: datetime | None = None,
    labels: Labels | None = None,
) -> StreamingQuery:
    """Append one raw telemetry row per message, including malformed ones, partitioned by arrival time.

    Each row keeps its ``message_id`` so it can be traced back to the source.
    """
    return subscribe(
        spark, source, _raw_sink(raw_path, rules, clock, labels), checkpoint, interval
    )


def skip_existing_files(
    spark: SparkSession, source: MessageFolder, raw_path: str, checkpoint: str
) -> None:
    """Mark existing source files as processed in the ingest checkpoint so that only new files are read."""
    pass_over(spark, source, _raw_sink(raw_path), checkpoint)


def start_capture(
    spark: SparkSession,
    source: MessageSource,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Copy messages byte for byte to a directory that can later be replayed as a source."""
    return subscribe(
        spark,
        source,
        lambda messages: parquet_append_sink(messages, path),
        checkpoint,
        interval,
    )


def start_enrichment(
    spark: SparkSession,
    source: MessageSource,
    routes: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    rules: DelayRules = DEFAULT_DELAY_RULES,
) -> StreamingQuery:
    """Append each message with its route's agency, names and mode, using a lookup materialized at startup."""
    route_lookup = materialize(build_route_lookup(routes), "routes")

    def sink(messages: DataFrame) -> DataStreamWriter:
        enriched = parse_messages(messages, rules).join(
            route_lookup, "route_id", "left"
        )
        return parquet_append_sink(
            enriched.withColumn("route_known", has_values("feed_id")).select(
                *ENRICHED_SCHEMA
            ),
            path,
        )

    return subscribe(spark, source, sink, checkpoint, interval)


def accepted_table(path: str) -> LiveTable:
    fields = {
        "message_id": "bigint",
        **MESSAGE_SCHEMA,
        "event_time": "timestamp",
        "delay_status": "string",
    }
    return LiveTable(path, {**fields, "broker_date": "date"}, "broker_date")


def quarantine_table(path: str) -> LiveTable:
    validation_fields = {"verdict": "string", "bad_fields": "string"}
    return LiveTable(
        path,
        {**ENVELOPE_SCHEMA, **validation_fields, "broker_date": "date"},
        "broker_date",
    )


def start_quarantine(
    spark: SparkSession,
    source: MessageSource,
    quarantine_path: str,
    accepted_path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    rules: DelayRules = DEFAULT_DELAY_RULES,
) -> StreamingQuery:
    """Store valid messages in parsed form and quarantine the rest with their rejection reason and raw bytes."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_valid = col("verdict") == OK
        accepted_table(accepted_path).append(batch.where(is_valid), batch_id)
        quarantine_table(quarantine_path).append(batch.where(~is_valid), batch_id)

    return subscribe(
        spark, source, validated_batch_sink(process_batch, rules), checkpoint, interval
    )


def validated_batch_sink(process_batch: BatchFunction, rules: DelayRules) -> Sink:
    """Build a sink that passes parsed messages, with their verdict and ``broker_date``, to ``process_batch``."""

    def sink(messages: DataFrame) -> DataStreamWriter:
        dated_messages = messages.withColumn(
            "broker_date", service_date(col("broker_time"))
        )
        return for_each_batch(
            with_verdicts(parse_messages(dated_messages, rules)), process_batch
        )

    return sink


def deduplicated_table(path: str, period_seconds: int = HOUR) -> EventLog:
    return EventLog(path, {**MESSAGE_SCHEMA, "event_time": "timestamp"}, period_seconds)


def start_deduplication(
    spark: SparkSession,
    source: MessageSource,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    period_seconds: int = HOUR,
) -> StreamingQuery:
    """Append deduplicated observations, dropping duplicates no matter how late they arrive.

    Messages without a vehicle ID or event time cannot be identified and are all kept. A duplicate has the same
    event time as its original, so each batch only reads stored rows in its own time ranges. ``period_seconds``
    must not change for the lifetime of the table.
    """
    table = deduplicated_table(path, period_seconds)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge_batches(batch, batch_id)
        has_key = has_values("vehicle_id", "event_time")
        # Pack the columns into a struct to make the comparison null-safe.
        reading = struct(*batch.columns).alias("reading")
        incoming = batch.where(has_key).select(reading).distinct()
        stored = table.look_up(
            batch.where(has_key), col("timestamp"), col("timestamp"), batch_id
        )
        # Semi-join first so that Spark can broadcast a small batch instead of shuffling the stored rows.
        duplicates = stored.select(reading).join(incoming, "reading", "left_semi")
        new_rows = incoming.join(duplicates, "reading", "left_anti").select("reading.*")
        table.append(new_rows.unionByName(batch.where(~has_key)), batch_id)

    return subscribe(
        spark,
        source,
        parsed_batch_sink(list(table.schema), process_batch),
        checkpoint,
        interval,
    )


def _raw_sink(
    raw_path: str,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    clock: datetime | None = None,
    labels: Labels | None = None,
) -> Sink:
    def sink(messages: DataFrame) -> DataStreamWriter:
        telemetry = with_arrival_keys(
            parse_messages(messages, rules).withColumn(
                "ingest_time", run_timestamp(clock)
            )
        )
        return parquet_append_sink(
            with_labels(telemetry.select("message_id", *RAW_TELEMETRY_SCHEMA), labels),
            raw_path,
            ARRIVAL_PARTITION_COLUMNS,
        )

    return sink
