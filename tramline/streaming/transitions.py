"""Streaming jobs that track each vehicle's delay status changes and recoveries.

Both depend on the event-time order of a vehicle's reports, which late-arriving messages can change. Both are
append-only: each batch appends its new and updated rows and reads only the time ranges that can affect them.
``period_seconds`` must not change for the lifetime of the checkpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.readings import has_values
from tramline.functions.timekeys import DAY, HOUR, LAST_SECOND, epoch_period_index
from tramline.operators.ranking import select_max_per_key
from tramline.operators.sequences import with_time_window_columns
from tramline.session import cached
from tramline.sources.messages import MessageSource
from tramline.streaming.logs import EventLog
from tramline.streaming.runner import DEFAULT_INTERVAL, parsed_batch_sink, subscribe
from tramline.streaming.tables import LiveTable, union_with_stored

STATUS_CHANGE_SCHEMA = {
    "vehicle_id": "string",
    "event_time": "timestamp",
    "previous_time": "timestamp",
    "route_id": "string",
    "from_status": "string",
    "to_status": "string",
    "delay_seconds": "int",
}
RECOVERY_SCHEMA = {
    "message_id": "bigint",
    "vehicle_id": "string",
    "route_id": "string",
    "event_time": "timestamp",
    "delay_seconds": "int",
    "recovered_at": "timestamp",
    "recovery_seconds": "bigint",
}

_REPORT_KEY_SCHEMA = {"vehicle_id": "string", "timestamp": "bigint"}
# Field order is the tie-breaker: among reports with the same vehicle and timestamp, the maximum is kept.
_READING_SCHEMA = {
    "message_id": "bigint",
    "delay_status": "string",
    "route_id": "string",
    "delay_seconds": "int",
}
_LINKED_REPORT_SCHEMA = {
    **_REPORT_KEY_SCHEMA,
    **_READING_SCHEMA,
    "previous": "struct<timestamp bigint, delay_status string>",
}


def change_table(path: str, period_seconds: int = HOUR) -> EventLog:
    return EventLog(
        path,
        {**STATUS_CHANGE_SCHEMA, **_REPORT_KEY_SCHEMA, "withdrawn": "boolean"},
        period_seconds,
        key=tuple(_REPORT_KEY_SCHEMA),
    )


def start_status_changes(
    spark: SparkSession,
    source: MessageSource,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    period_seconds: int = HOUR,
    buckets: int = 8,
) -> StreamingQuery:
    """Log each report whose live delay status differs from the vehicle's previous report, regardless of the gap.

    An in-order report only needs the vehicle's latest report, which is stored in hash ``buckets``. Late-arriving
    reports use a log that links every report to its predecessor, so only the next stored report is needed.
    """
    changes = change_table(path, period_seconds)
    report_log = EventLog(
        f"{checkpoint}/reports",
        _LINKED_REPORT_SCHEMA,
        period_seconds,
        key=tuple(_REPORT_KEY_SCHEMA),
    )
    # The periods in which each vehicle reported, identified by their start timestamp.
    active_period_log = EventLog(f"{checkpoint}/visits", _REPORT_KEY_SCHEMA, DAY)
    latest_state = LiveTable(
        f"{checkpoint}/latest",
        {**_REPORT_KEY_SCHEMA, **_READING_SCHEMA, "bucket": "bigint"},
        "bucket",
    )

    def period_start(column: str) -> Column:
        return epoch_period_index(col(column), period_seconds) * period_seconds

    def read_subsequent_reports(late_reports: DataFrame, batch_id: int) -> DataFrame:
        """Read stored reports from each late report to the end of its period, plus the vehicle's next active period."""
        late_periods = late_reports.where(
            period_start("timestamp") < period_start("latest_second")
        )
        late_periods = late_periods.select(
            "vehicle_id",
            period_start("timestamp").alias("timestamp"),
            lit(True).alias("is_late"),
        )
        active_periods = active_period_log.look_up(
            late_periods, col("timestamp"), lit(LAST_SECOND), batch_id
        )
        next_periods = (
            late_periods.unionByName(
                active_periods.join(late_periods, "vehicle_id", "left_semi").withColumn(
                    "is_late", lit(False)
                )
            )
            .groupBy(*_REPORT_KEY_SCHEMA)
            .agg(F.max("is_late").alias("is_late"))
            .withColumn(
                "follows",
                lag("is_late").over(
                    Window.partitionBy("vehicle_id").orderBy("timestamp")
                ),
            )
            .where("follows")
        )
        range_starts = late_reports.select(*_REPORT_KEY_SCHEMA).union(
            next_periods.select(*_REPORT_KEY_SCHEMA)
        )
        stored = report_log.look_up(
            range_starts,
            col("timestamp"),
            period_start("timestamp") + period_seconds - 1,
            batch_id,
        )
        return stored.join(late_reports, "vehicle_id", "left_semi")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        reports = _filter_valid_reports(batch).select(
            *_REPORT_KEY_SCHEMA, *_READING_SCHEMA
        )
        bucketed = reports.withColumn("bucket", pmod(xxhash64("vehicle_id"), buckets))

        def update_state(previous_state: DataFrame) -> DataFrame:
            latest_reports = previous_state.drop("bucket").join(
                reports, "vehicle_id", "left_semi"
            )
            reports_with_latest = reports.join(
                latest_reports.selectExpr("vehicle_id", "timestamp AS latest_second"),
                "vehicle_id",
                "left",
            )
            other_period_reports = reports_with_latest.where(
                ~period_start("timestamp").eqNullSafe(period_start("latest_second"))
            )
            stored = read_subsequent_reports(
                reports_with_latest.where("timestamp <= latest_second"), batch_id
            )
            with cached(
                _relink_reports(reports, latest_reports, stored)
            ) as updated_reports:
                report_log.append(updated_reports, batch_id)
                changes.append(_to_status_changes(updated_reports), batch_id)
            active_period_log.append(
                other_period_reports.select(
                    "vehicle_id", period_start("timestamp").alias("timestamp")
                ).distinct(),
                batch_id,
            )
            return select_max_per_key(
                union_with_stored(bucketed, previous_state),
                ["vehicle_id", "bucket"],
                ["timestamp", *_READING_SCHEMA],
            )

        for table in (report_log, active_period_log, changes):
            table.merge_batches(batch, batch_id)
        latest_state.update(
            batch.sparkSession,
            latest_state.partitions_of(bucketed),
            batch_id,
            update_state,
        )

    sink = parsed_batch_sink(
        [*_REPORT_KEY_SCHEMA, "event_time", *_READING_SCHEMA], process_batch, rules
    )
    return subscribe(spark, source, sink, checkpoint, interval)


def recovery_table(path: str, period_seconds: int = HOUR) -> EventLog:
    return EventLog(
        path,
        {**RECOVERY_SCHEMA, "timestamp": "bigint"},
        period_seconds,
        key=("message_id",),
    )


def start_recoveries(
    spark: SparkSession,
    source: MessageSource,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    period_seconds: int = HOUR,
    horizon: int = HOUR,
) -> StreamingQuery:
    """Match each severe-delay report to the vehicle's first on-time report in the next ``horizon`` seconds.

    A severe report is written immediately and updated once its recovery is known. The two may arrive in any order.
    """
    recoveries = recovery_table(path, period_seconds)
    on_time_log = EventLog(f"{checkpoint}/on_time", _REPORT_KEY_SCHEMA, period_seconds)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for table in (on_time_log, recoveries):
            table.merge_batches(batch, batch_id)
        reports = _filter_valid_reports(batch)
        timestamp = col("timestamp")
        on_time = reports.where(rules.is_on_time()).select(*_REPORT_KEY_SCHEMA)
        severe = reports.where(rules.is_severe())

        stored_severe = recoveries.look_up(
            on_time, timestamp - horizon, timestamp - 1, batch_id
        )
        stored_on_time = on_time_log.look_up(
            severe, timestamp + 1, timestamp + horizon, batch_id
        ).join(severe, "vehicle_id", "left_semi")
        candidates = severe.withColumn("is_new", lit(True)).unionByName(
            stored_severe.join(on_time, "vehicle_id", "left_semi"),
            allowMissingColumns=True,
        )
        upserts = (
            candidates.join(
                _waits(candidates, union_with_stored(on_time, stored_on_time), horizon),
                list(_REPORT_KEY_SCHEMA),
                "left",
            )
            .where(f"is_new OR wait < coalesce(recovery_seconds, {horizon + 1})")
            .withColumn("recovery_seconds", col("wait"))
            .withColumn("recovered_at", timestamp_seconds(timestamp + col("wait")))
        )
        recoveries.append(upserts, batch_id)
        on_time_log.append(on_time, batch_id)

    columns = [
        "message_id",
        "vehicle_id",
        "route_id",
        "timestamp",
        "event_time",
        "delay_seconds",
    ]
    return subscribe(
        spark,
        source,
        parsed_batch_sink(columns, process_batch, rules),
        checkpoint,
        interval,
    )


def _filter_valid_reports(batch: DataFrame) -> DataFrame:
    return batch.where(has_values("vehicle_id", "event_time", "delay_seconds"))


def _relink_reports(
    incoming: DataFrame, latest: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return reports that are new or whose reading or ``previous`` changed, with the stored version in ``old``.

    A report's predecessor is the latest of three candidates: the preceding report in the inputs, its own stored
    predecessor, and the next stored report's predecessor, provided that is earlier than the report itself.
    """
    reading = struct(*_READING_SCHEMA).alias("reading")
    reports = (
        incoming.select(
            *_REPORT_KEY_SCHEMA,
            reading,
            lit(True).alias("arrived"),
            lit(None).alias("old"),
        )
        .union(latest.select(*_REPORT_KEY_SCHEMA, reading, lit(False), lit(None)))
        .union(
            stored.select(
                *_REPORT_KEY_SCHEMA, reading, lit(False), struct(reading, "previous")
            )
        )
        .groupBy(*_REPORT_KEY_SCHEMA)
        .agg(*(F.max(column).alias(column) for column in ("reading", "arrived", "old")))
        .selectExpr(
            "*",
            "struct(timestamp, reading.delay_status) AS link",
            f"floor(timestamp / {DAY}) AS day",
        )
    )
    # Window within each vehicle-day, then across days, to limit skew: a backlog may hold one vehicle's long history.
    within_day_window = Window.partitionBy("vehicle_id", "day").orderBy("timestamp")
    cross_day_window = Window.partitionBy("vehicle_id").orderBy("day")
    next_stored = expr("lead(old) IGNORE NULLS")
    day_boundaries = (
        reports.groupBy("vehicle_id", "day")
        .agg(
            F.max("link").alias("link"),
            expr("min_by(old, timestamp) FILTER (WHERE old IS NOT NULL) AS old"),
        )
        .select(
            "vehicle_id",
            "day",
            lag("link").over(cross_day_window).alias("before"),
            next_stored.over(cross_day_window).alias("after"),
        )
    )
    input_predecessor = coalesce(lag("link").over(within_day_window), "before")
    stored_predecessor = coalesce("old", next_stored.over(within_day_window), "after")[
        "previous"
    ]
    use_stored_predecessor = "named.timestamp < timestamp AND (before IS NULL OR named.timestamp > before.timestamp)"
    return (
        reports.join(day_boundaries, ["vehicle_id", "day"])
        .withColumns({"before": input_predecessor, "named": stored_predecessor})
        .withColumn("previous", expr(f"if({use_stored_predecessor}, named, before)"))
        .where("if(old IS NULL, arrived, old != struct(reading, previous))")
        .select(*_REPORT_KEY_SCHEMA, "reading.*", "previous", "old")
    )


def _to_status_changes(updated_reports: DataFrame) -> DataFrame:
    return updated_reports.selectExpr(
        *_REPORT_KEY_SCHEMA,
        "timestamp_seconds(timestamp) AS event_time",
        "timestamp_seconds(previous.timestamp) AS previous_time",
        "route_id",
        "previous.delay_status AS from_status",
        "delay_status AS to_status",
        "delay_seconds",
        "coalesce(delay_status = previous.delay_status, true) AS withdrawn",
        "old.reading.delay_status != old.previous.delay_status AS was_change",
    ).where("NOT withdrawn OR was_change")


def _waits(severe: DataFrame, on_time: DataFrame, horizon: int) -> DataFrame:
    """Compute the ``wait`` to the next on-time report per vehicle and severe timestamp, if within ``horizon``."""
    flagged_reports = severe.selectExpr(
        "vehicle_id", "timestamp", "true AS severe"
    ).union(on_time.selectExpr("vehicle_id", "timestamp", "false AS severe"))
    timeline = flagged_reports.groupBy("vehicle_id", "timestamp").agg(
        expr("any(severe) AS severe"),
        expr("if(every(severe), NULL, timestamp) AS on_time_second"),
    )

    def build_wait_column(window: WindowSpec) -> dict[str, Column]:
        return {
            "wait": expr("lead(on_time_second) IGNORE NULLS").over(window)
            - col("timestamp")
        }

    return (
        with_time_window_columns(
            timeline, ["vehicle_id"], build_wait_column, after=horizon
        )
        .where(col("severe") & (col("wait") <= horizon))
        .select("vehicle_id", "timestamp", "wait")
    )
