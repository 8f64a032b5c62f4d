"""Streaming route metrics. Each table stores running totals that micro-batches update incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.measures import (
    MEASURES,
    READING_COLUMNS,
    TOTALS,
    measure_of_totals,
    merge_totals,
    sum_columns,
    partial_aggregates,
)
from tramline.functions.readings import has_values
from tramline.functions.timekeys import DAY, epoch_period_index
from tramline.operators.ranking import exact_percentiles
from tramline.operators.telemetry import (
    ROUTE_HOUR_KEY,
    filter_timed_observations,
    with_service_keys,
    with_string_keys,
)
from tramline.routes.disruptions import (
    DEFAULT_DISRUPTION_RULE,
    DisruptionRule,
    severity_totals,
    summed_severity_totals,
)
from tramline.schemas import ROUTE_PERFORMANCE_SCHEMA
from tramline.sources import parquet, storage
from tramline.sources.messages import MessageSource
from tramline.streaming.runner import DEFAULT_INTERVAL, parsed_batch_sink, subscribe
from tramline.streaming.tables import LiveTable, union_with_stored

ALERT_SCHEMA = {
    "route_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "observations": "bigint",
    "severe_observations": "bigint",
    "pct_severe_delay": "double",
    "max_delay_seconds": "int",
}
DEVIATION_SCHEMA = {
    "route_id": "string",
    "hour_start": "timestamp",
    "observations": "bigint",
    "avg_delay_seconds": "double",
    "baseline_observations": "bigint",
    "baseline_p90_delay": "int",
    "is_unusual": "boolean",
}
_BASELINE_SCHEMA = {
    "route_id": "string",
    "service_hour": "int",
    "baseline_observations": "bigint",
    "baseline_p90_delay": "int",
}


def rollup_table(path: str) -> LiveTable:
    return LiveTable(
        path,
        {**ROUTE_PERFORMANCE_SCHEMA, **dict.fromkeys(TOTALS, "bigint")},
        "service_date",
    )


def start_rollup(
    spark: SparkSession,
    source: MessageSource,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    rules: DelayRules = DEFAULT_DELAY_RULES,
) -> StreamingQuery:
    """Maintain the hourly route rollup. Late-arriving messages update the hour of their event time."""
    table = rollup_table(path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        observations = with_service_keys(batch)
        batch_totals = with_string_keys(
            observations.groupBy(*ROUTE_HOUR_KEY).agg(*partial_aggregates(rules))
        )

        def merge(stored: DataFrame) -> DataFrame:
            merged_totals = (
                union_with_stored(batch_totals, stored)
                .groupBy(*ROUTE_HOUR_KEY)
                .agg(*merge_totals())
            )
            return merged_totals.select("*", *map(measure_of_totals, MEASURES))

        table.update(
            batch.sparkSession, table.partitions_of(observations), batch_id, merge
        )

    sink = parsed_batch_sink(["route_id", "timestamp", *READING_COLUMNS], process_batch)
    return subscribe(spark, source, sink, checkpoint, interval)


def alert_table(path: str) -> LiveTable:
    return LiveTable(
        path, {**ALERT_SCHEMA, "epoch_day": "bigint"}, "epoch_day", retracts=True
    )


def start_alerts(
    spark: SparkSession,
    source: MessageSource,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    disruption: DisruptionRule = DEFAULT_DISRUPTION_RULE,
    slide_seconds: int = 300,
) -> StreamingQuery:
    """Maintain a table of the sliding windows in which a route is disrupted.

    An alert is emitted as soon as the disruption rule is met, without waiting for the window to close, and is
    retracted if later messages invalidate it.
    """
    alerts = alert_table(path)
    window_state = LiveTable(f"{checkpoint}/windows", alerts.schema, alerts.partition)
    keys = ("route_id", "window_start", "window_end", "epoch_day")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sliding_window = window(
            "event_time",
            f"{disruption.window_seconds} seconds",
            f"{slide_seconds} seconds",
        )
        windowed = (
            batch.where(has_values("route_id", "event_time"))
            .select("route_id", "delay_seconds", sliding_window)
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
            .withColumn(
                "epoch_day", epoch_period_index(unix_seconds("window_start"), DAY)
            )
        )
        batch_totals = windowed.groupBy(*keys).agg(*severity_totals(rules))

        def merge(stored: DataFrame) -> DataFrame:
            return (
                union_with_stored(batch_totals, stored)
                .groupBy(*keys)
                .agg(*summed_severity_totals())
                .withColumn(
                    "pct_severe_delay",
                    try_divide("severe_observations", "observations"),
                )
            )

        affected_days = window_state.partitions_of(windowed)
        window_state.update(batch.sparkSession, affected_days, batch_id, merge)
        alerts.replace(
            window_state.read(batch.sparkSession, affected_days).where(
                disruption.holds()
            ),
            affected_days,
        )

    sink = parsed_batch_sink(["route_id", "event_time", "delay_seconds"], process_batch)
    return subscribe(spark, source, sink, checkpoint, interval)


def deviation_table(path: str) -> LiveTable:
    state_fields = {
        "delay_sum": "bigint",
        "service_hour": "int",
        "service_date": "date",
    }
    return LiveTable(path, {**DEVIATION_SCHEMA, **state_fields}, "service_date")


def compute_hourly_baseline(history: DataFrame) -> DataFrame:
    """Compute the count and exact 90th percentile of historical delays per route and hour of day."""
    return exact_percentiles(
        filter_timed_observations(history, "route_id", "delay_seconds"),
        ["route_id", "service_hour"],
        "delay_seconds",
        {"baseline_p90_delay": 90},
        F.sum("count").alias("baseline_observations"),
    )


def get_or_create_baseline(history: DataFrame, checkpoint: str) -> DataFrame:
    """Load the baseline stored with the checkpoint, running :func:`compute_hourly_baseline` on the first start."""
    spark = history.sparkSession
    path = f"{checkpoint}/baseline"
    if not storage.exists(spark, f"{path}/_complete"):
        parquet.replace_table(compute_hourly_baseline(history), path)
        storage.touch(spark, f"{path}/_complete")
    return parquet.read_table(spark, path, _BASELINE_SCHEMA)


def start_deviations(
    spark: SparkSession,
    source: MessageSource,
    history: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain a table comparing each route's live hourly delay with its baseline for that hour of day.

    The baseline is computed on the first start and stored with the checkpoint so that all rows are
    compared against the same baseline.
    """
    table = deviation_table(path)
    keys = (*ROUTE_HOUR_KEY, "hour_start")
    baseline = get_or_create_baseline(history, checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        observations = filter_timed_observations(batch, "route_id", "delay_seconds")
        batch_totals = observations.groupBy(*keys).agg(
            count("*").alias("observations"), F.sum("delay_seconds").alias("delay_sum")
        )

        def merge(stored: DataFrame) -> DataFrame:
            merged_totals = (
                union_with_stored(batch_totals, stored)
                .groupBy(*keys)
                .agg(*sum_columns("observations", "delay_sum"))
            )
            avg_delay = try_divide("delay_sum", "observations")
            return (
                merged_totals.join(baseline, ["route_id", "service_hour"], "left")
                .withColumns(
                    {
                        "avg_delay_seconds": avg_delay,
                        "is_unusual": avg_delay > col("baseline_p90_delay"),
                    }
                )
                .fillna({"baseline_observations": 0, "is_unusual": False})
            )

        table.update(
            batch.sparkSession, table.partitions_of(observations), batch_id, merge
        )

    sink = parsed_batch_sink(["route_id", "timestamp", "delay_seconds"], process_batch)
    return subscribe(spark, source, sink, checkpoint, interval)
