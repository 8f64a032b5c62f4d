"""Streaming tables for each vehicle's latest state and service sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.measures import READING_COLUMNS
from tramline.functions.readings import has_values
from tramline.functions.timekeys import DAY, epoch_period_index
from tramline.operators.sequences import merge_spans, span_times, sessionize
from tramline.sources.messages import MessageSource
from tramline.streaming.runner import DEFAULT_INTERVAL, parsed_batch_sink, subscribe
from tramline.streaming.tables import LiveTable, union_with_stored

VEHICLE_STATE_SCHEMA = {
    "vehicle_id": "string",
    "message_id": "bigint",
    "event_time": "timestamp",
    "route_id": "string",
    "lat": "double",
    "lon": "double",
    "speed_kmh": "int",
    "delay_seconds": "int",
    "occupancy": "int",
    "delay_status": "string",
    "messages": "bigint",
    "last_heard": "timestamp",
}
SESSION_SCHEMA = {
    "vehicle_id": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "messages": "bigint",
    "avg_delay_seconds": "double",
    "max_delay_seconds": "int",
}

# Column order matters: a vehicle's latest report is the max of a struct of these columns.
_REPORT_COLUMNS = (
    "event_time",
    "message_id",
    "route_id",
    "lat",
    "lon",
    *READING_COLUMNS,
    "delay_status",
)
_SESSION_AGGREGATIONS = {
    "messages": F.sum,
    "delays": F.sum,
    "delay_sum": F.sum,
    "max_delay_seconds": F.max,
}


def state_table(path: str) -> LiveTable:
    return LiveTable(path, {**VEHICLE_STATE_SCHEMA, "bucket": "bigint"}, "bucket")


def start_vehicle_state(
    spark: SparkSession,
    source: MessageSource,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    buckets: int = 8,
) -> StreamingQuery:
    """Start a streaming query that upserts the latest report for each vehicle.

    A late-arriving message is counted but never overwrites a newer report. Vehicles are
    hash-partitioned into ``buckets`` partitions; this count must not change for the life of the table.
    """
    table = state_table(path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = (
            batch_df.where(has_values("vehicle_id", "event_time"))
            .withColumnRenamed("broker_time", "last_heard")
            .withColumns(
                {"messages": lit(1), "bucket": pmod(xxhash64("vehicle_id"), buckets)}
            )
        )

        def merge_state(stored_df: DataFrame) -> DataFrame:
            return (
                union_with_stored(incoming_df, stored_df)
                .groupBy("vehicle_id", "bucket")
                .agg(
                    F.max(struct(*_REPORT_COLUMNS)).alias("newest"),
                    F.sum("messages").alias("messages"),
                    F.max("last_heard").alias("last_heard"),
                )
                .select("*", "newest.*")
            )

        table.update(
            batch_df.sparkSession,
            table.partitions_of(incoming_df),
            batch_id,
            merge_state,
        )

    sink = parsed_batch_sink(
        ["vehicle_id", "broker_time", *_REPORT_COLUMNS], upsert_batch, rules
    )
    return subscribe(spark, source, sink, checkpoint, interval)


def session_table(path: str) -> LiveTable:
    """Return the session table, partitioned by session start and end day, e.g. ``epoch_days=20038_20039``.

    This lets the partitions a new message can affect be identified from their names alone.
    """
    internal_schema = dict.fromkeys(
        ("start_second", "end_second", "delays", "delay_sum"), "bigint"
    )
    return LiveTable(
        path,
        {**SESSION_SCHEMA, **internal_schema, "epoch_days": "string"},
        "epoch_days",
        retracts=True,
    )


def start_sessions(
    spark: SparkSession,
    source: MessageSource,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    max_gap: int = 1800,
) -> StreamingQuery:
    """Start a streaming query that maintains each vehicle's service sessions, including open ones.

    A late-arriving message can extend or merge existing sessions.
    """
    table = session_table(path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        reports_df = batch_df.where(has_values("vehicle_id", "event_time"))
        per_second_df = reports_df.groupBy("vehicle_id", "timestamp").agg(
            count("*").alias("messages"),
            count("delay_seconds").alias("delays"),
            F.sum("delay_seconds").alias("delay_sum"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
        incoming_df = sessionize(
            per_second_df, ["vehicle_id"], max_gap, _SESSION_AGGREGATIONS
        )

        def merge_sessions(stored_df: DataFrame) -> DataFrame:
            # Sessions are more than max_gap seconds apart, so a vehicle has only a few dozen per day.
            merged_df = merge_spans(
                union_with_stored(incoming_df, stored_df),
                ["vehicle_id"],
                max_gap,
                _SESSION_AGGREGATIONS,
            )
            return merged_df.select(
                "*",
                *span_times(),
                try_divide("delay_sum", "delays").alias("avg_delay_seconds"),
                concat_ws(
                    "_", _day(col("start_second")), _day(col("end_second"))
                ).alias("epoch_days"),
            )

        table.update(
            batch_df.sparkSession,
            _find_partitions_within_gap(table, reports_df, max_gap),
            batch_id,
            merge_sessions,
        )

    sink = parsed_batch_sink(
        ["vehicle_id", "timestamp", "event_time", "delay_seconds"], upsert_batch
    )
    return subscribe(spark, source, sink, checkpoint, interval)


def _find_partitions_within_gap(
    table: LiveTable, reports_df: DataFrame, max_gap: int
) -> set[str]:
    epoch_seconds = col("timestamp")
    days_within_gap = explode(
        sequence(_day(epoch_seconds - max_gap), _day(epoch_seconds + max_gap))
    )
    days = {day for (day,) in reports_df.select(days_within_gap).distinct().collect()}

    def is_affected(partition: str) -> bool:
        start_day, end_day = map(int, partition.split("_"))
        return not days.isdisjoint(range(start_day, end_day + 1))

    return {f"{day}_{day}" for day in days}.union(
        filter(is_affected, table.stored_partitions(reports_df.sparkSession))
    )


def _day(epoch_seconds: Column) -> Column:
    return epoch_period_index(epoch_seconds, DAY)
