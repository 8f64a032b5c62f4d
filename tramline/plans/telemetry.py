"""The telemetry pipeline: raw telemetry to delay facts to route performance.

The ``build_*`` jobs fully rebuild a table from its input. The ``refresh_*`` jobs incrementally process
data added since their last run, and are the ones to schedule. They append facts through a commit log,
so the two write modes must never be mixed on the same fact table.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.timekeys import UTC
from tramline.operators.telemetry import Labels, roll_up, to_delay_facts, with_labels
from tramline.schemas import DELAY_FACTS_SCHEMA, MESSAGE_SCHEMA, RAW_TELEMETRY_SCHEMA
from tramline.sources import parquet, storage
from tramline.sources.lake import (
    SERVICE_DATE_PARTITION_COLUMNS,
    Folders,
    Lake,
    read_delay_facts,
    read_lake_facts,
    read_reported_fields,
)
from tramline.sources.messages import KafkaTopic, MessageSource
from tramline.streaming.ingest import start_ingest
from tramline.streaming.runner import DEFAULT_INTERVAL, parquet_append_sink, start


class MixedWriteModeError(RuntimeError):
    """Raised when a fact table would mix full builds and incremental refreshes, which hides rows from readers."""


def build_delay_facts(
    spark: SparkSession,
    raw_paths: Folders,
    facts_path: str,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    time_zone: str = UTC,
    clock: datetime | None = None,
    rebalance: bool = True,
) -> None:
    """Overwrite the fact table with one fact per row of raw telemetry.

    The job shuffles only to control output file sizes. Raw telemetry partitioned by ingest time is already roughly
    ordered by service date, so ``rebalance`` can be disabled for it.
    """
    if _has_commit_log(spark, facts_path):
        raise MixedWriteModeError(
            f"{facts_path} is kept by refreshes; build into a new folder"
        )
    facts = to_delay_facts(
        read_reported_fields(spark, raw_paths), rules, time_zone, clock
    )
    parquet.replace_table(facts, facts_path, SERVICE_DATE_PARTITION_COLUMNS, rebalance)


def build_route_performance(
    spark: SparkSession,
    facts_path: str,
    rollup_path: str,
    rules: DelayRules = DEFAULT_DELAY_RULES,
) -> None:
    """Rebuild the rollup from all stored facts, in the time zone of their service dates."""
    parquet.replace_table(
        roll_up(read_delay_facts(spark, facts_path), rules=rules),
        rollup_path,
        SERVICE_DATE_PARTITION_COLUMNS,
    )


def start_lake_ingest(
    spark: SparkSession,
    lake: Lake,
    source: MessageSource,
    interval: str | None = DEFAULT_INTERVAL,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    labels: Labels | None = None,
) -> StreamingQuery:
    """Start ingesting into the lake's current period, resuming where the previous period stopped."""
    if lake.period and isinstance(source, KafkaTopic):
        source = source.after(
            spark, replace(lake, period=lake.period - 1).period_checkpoint("ingest")
        )
    checkpoint = lake.period_checkpoint("ingest")
    return start_ingest(
        spark, source, lake.raw_telemetry, checkpoint, interval, rules, labels=labels
    )


def refresh_delay_facts(
    spark: SparkSession,
    lake: Lake,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    time_zone: str = UTC,
    labels: Labels | None = None,
) -> None:
    """Append facts for the raw files that have not been processed yet."""
    existing_dates = parquet.list_partition_values(
        spark, lake.delay_facts, "service_date"
    )
    if existing_dates and not _has_commit_log(spark, lake.delay_facts):
        raise MixedWriteModeError(
            f"{lake.delay_facts} was built in one piece; refresh into a new lake"
        )
    storage.make_dirs(spark, lake.raw_telemetry)
    telemetry = parquet.stream_table(
        spark, lake.raw_telemetry, RAW_TELEMETRY_SCHEMA
    ).select(*MESSAGE_SCHEMA)
    if lake.history is not None and lake.period == 0:
        telemetry = telemetry.union(
            parquet.stream_table(spark, lake.history, MESSAGE_SCHEMA).select(
                *MESSAGE_SCHEMA
            )
        )
    facts = with_labels(to_delay_facts(telemetry, rules, time_zone), labels).hint(
        "rebalance", *SERVICE_DATE_PARTITION_COLUMNS
    )
    sink = parquet_append_sink(facts, lake.delay_facts, SERVICE_DATE_PARTITION_COLUMNS)
    start(sink, lake.period_checkpoint("delay_facts"), interval=None).awaitTermination()


def refresh_route_performance(
    spark: SparkSession,
    lake: Lake,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    labels: Labels | None = None,
) -> None:
    """Fully recompute the rollup partitions for service dates with new facts since the last run.

    The job streams the fact table with its own checkpoint, so it also picks up facts from runs that
    stopped before updating the rollup.
    """

    def recompute_partitions(new_facts: DataFrame, _batch_id: int) -> None:
        dates = parquet.collect_partition_values(new_facts, "service_date")
        if dates:
            facts = read_lake_facts(spark, lake, dates)
            rollup = with_labels(roll_up(facts, rules=rules), labels)
            parquet.replace_partitions(
                rollup, lake.route_performance, SERVICE_DATE_PARTITION_COLUMNS
            )

    storage.make_dirs(spark, lake.route_performance)
    changed_dates = parquet.stream_table(
        spark, lake.delay_facts, DELAY_FACTS_SCHEMA
    ).select("service_date")
    sink = changed_dates.writeStream.foreachBatch(recompute_partitions)
    start(
        sink, lake.period_checkpoint("route_performance"), interval=None
    ).awaitTermination()


def refresh_lake(
    spark: SparkSession,
    lake: Lake,
    source: MessageSource | None = None,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    time_zone: str = UTC,
    labels: Labels | None = None,
) -> None:
    """Ingest pending messages, then incrementally refresh the facts and the rollup.

    Omit ``source`` when ingestion runs continuously as a separate job.
    """
    if source is not None:
        start_lake_ingest(spark, lake, source, None, rules, labels).awaitTermination()
    refresh_delay_facts(spark, lake, rules, time_zone, labels)
    refresh_route_performance(spark, lake, rules, labels)


def _has_commit_log(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/_spark_metadata")
