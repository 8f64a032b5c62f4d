"""Control room dashboard: live vehicle status per route, compared with the historical baseline for that hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.readings import has_values
from tramline.functions.timekeys import epoch_to_hour
from tramline.operators.ranking import select_max_per_key
from tramline.operators.snapshots import build_route_lookup
from tramline.quality.messages import OK
from tramline.sources import parquet
from tramline.sources.messages import MessageSource
from tramline.sources.scratch import materialize
from tramline.streaming.ingest import quarantine_table, validated_batch_sink
from tramline.streaming.routes import get_or_create_baseline
from tramline.streaming.runner import DEFAULT_INTERVAL, subscribe
from tramline.streaming.tables import LiveTable, union_with_stored

BOARD_SCHEMA = {
    "route_id": "string",
    "last_event_time": "timestamp",
    "vehicles": "bigint",
    "silent_vehicles": "bigint",
    "minor_vehicles": "bigint",
    "severe_vehicles": "bigint",
    "avg_delay_seconds": "double",
    "route_known": "boolean",
    "feed_id": "string",
    "route_short_name": "string",
    "baseline_p90_delay": "int",
    "is_unusual": "boolean",
}

# A vehicle's state is its latest message by timestamp; the remaining columns break ties in this order.
_STATE_SCHEMA = {
    "timestamp": "bigint",
    "message_id": "bigint",
    "route_id": "string",
    "delay_seconds": "int",
}


def read_board(spark: SparkSession, path: str) -> DataFrame:
    return parquet.read_table(spark, path, BOARD_SCHEMA)


def start_route_board(
    spark: SparkSession,
    source: MessageSource,
    history: DataFrame,
    routes: DataFrame,
    quarantine_path: str,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    current_seconds: int = 900,
    buckets: int = 8,
) -> StreamingQuery:
    """Quarantine invalid messages and aggregate the latest vehicle states into one row per route.

    A vehicle counts as silent if its latest report is more than ``current_seconds`` older than the latest on its
    route. The cost of a batch scales with fleet size, regardless of how much data was processed before. The
    baseline is computed from ``history`` on the first start only.
    """
    state_table = LiveTable(
        f"{checkpoint}/states",
        {"vehicle_id": "string", **_STATE_SCHEMA, "bucket": "bigint"},
        "bucket",
    )
    baseline_df = get_or_create_baseline(history, checkpoint)
    route_lookup_df = materialize(
        build_route_lookup(routes).select("route_id", "feed_id", "route_short_name"),
        "routes",
    )

    def write_board(session: SparkSession) -> None:
        board_df = (
            _aggregate_by_route(state_table.read(session), rules, current_seconds)
            .join(route_lookup_df, "route_id", "left")
            .join(baseline_df, ["route_id", "service_hour"], "left")
            .withColumn("route_known", has_values("feed_id"))
            .withColumn(
                "is_unusual", expr("(avg_delay_seconds > baseline_p90_delay) IS TRUE")
            )
        )
        parquet.replace_table(board_df.select(*BOARD_SCHEMA), path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("verdict") == OK
        quarantine_table(quarantine_path).append(batch_df.where(~is_valid), batch_id)
        updates_df = batch_df.where(is_valid & has_values("event_time")).select(
            "vehicle_id",
            *_STATE_SCHEMA,
            pmod(xxhash64("vehicle_id"), buckets).alias("bucket"),
        )

        def merge_states(stored_df: DataFrame) -> DataFrame:
            return select_max_per_key(
                union_with_stored(updates_df, stored_df),
                ["vehicle_id", "bucket"],
                list(_STATE_SCHEMA),
            )

        state_table.update(
            batch_df.sparkSession,
            state_table.partitions_of(updates_df),
            batch_id,
            merge_states,
        )
        write_board(batch_df.sparkSession)

    if not state_table.stored_partitions(spark):
        write_board(spark)
    return subscribe(
        spark, source, validated_batch_sink(process_batch, rules), checkpoint, interval
    )


def _aggregate_by_route(
    states_df: DataFrame, rules: DelayRules, current_seconds: int
) -> DataFrame:
    latest_timestamps_df = states_df.groupBy("route_id").agg(
        F.max("timestamp").alias("last_second")
    )
    is_current = col("last_second") - col("timestamp") <= current_seconds
    return (
        states_df.join(latest_timestamps_df, "route_id")
        .withColumn("delay_seconds", when(is_current, col("delay_seconds")))
        .groupBy("route_id", "last_second")
        .agg(
            count_if(is_current).alias("vehicles"),
            count_if(~is_current).alias("silent_vehicles"),
            count_if(rules.live_status() == "MINOR").alias("minor_vehicles"),
            count_if(rules.is_severe()).alias("severe_vehicles"),
            avg("delay_seconds").alias("avg_delay_seconds"),
        )
        .withColumn("last_event_time", timestamp_seconds("last_second"))
        .withColumn("service_hour", epoch_to_hour(col("last_second")))
    )
