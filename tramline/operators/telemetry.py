"""Transform messages into observations, delay facts and the hourly rollup. Only the rollup requires a shuffle."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tramline.functions import timekeys, wire
from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.measures import measure_aggregates, partial_aggregates
from tramline.functions.readings import has_valid_position, has_values
from tramline.functions.timekeys import HOUR, UTC
from tramline.schemas import DELAY_FACTS_SCHEMA

ROUTE_HOUR_KEY = ("route_id", "service_date", "service_hour")

# Literal columns added to every row a run writes, such as the scheduler's run number.
Labels = Mapping[str, bool | int | str]


def parse_messages(
    messages: DataFrame, rules: DelayRules = DEFAULT_DELAY_RULES
) -> DataFrame:
    """Parse each message's ``value`` into columns and add ``event_time`` and the live ``delay_status``.

    Malformed messages are kept, with null fields.
    """
    return with_message_fields(messages).withColumns(
        {
            "event_time": timekeys.event_time(col("timestamp")),
            "delay_status": rules.live_status(),
        }
    )


def with_message_fields(messages: DataFrame, non_finite: bool = False) -> DataFrame:
    """Parse ``value`` into the eight message schema fields; all are null unless it is a complete JSON object."""
    payload = wire.decode_payload(col("value"))
    # The parser can return partial results for truncated JSON, so revalidate records it flags as corrupt.
    is_complete = col("message")[
        wire.CORRUPT_RECORD_FIELD
    ].isNull() | wire.is_complete_object(payload)
    return (
        messages.withColumn("message", wire.parse_message(payload, non_finite))
        .withColumn("message", when(is_complete, col("message")))
        .select(*messages.columns, "message.*")
        .drop(wire.CORRUPT_RECORD_FIELD)
    )


def encode_messages(telemetry: DataFrame) -> DataFrame:
    """Serialize each row into a ``value`` payload for republishing."""
    return telemetry.select(wire.encode_message().alias("value"))


def with_arrival_keys(df: DataFrame) -> DataFrame:
    """Add the ``ingest_date`` and ``ingest_hour`` partition columns, derived from ``ingest_time`` in UTC."""
    ingest_time = col("ingest_time")
    return df.withColumns(
        {
            "ingest_date": timekeys.format_date(timekeys.service_date(ingest_time)),
            "ingest_hour": timekeys.format_hour(timekeys.service_hour(ingest_time)),
        }
    )


def with_service_keys(telemetry: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Add ``event_time``, ``service_date`` and ``service_hour``; all are null without a plausible timestamp."""
    event_time = col("event_time")
    return telemetry.withColumn(
        "event_time", timekeys.event_time(col("timestamp"))
    ).withColumns(
        {
            "service_date": timekeys.service_date(event_time, time_zone),
            "service_hour": timekeys.service_hour(event_time, time_zone),
        }
    )


def with_labels(df: DataFrame, labels: Labels | None) -> DataFrame:
    return (
        df.withColumns({name: lit(value) for name, value in labels.items()})
        if labels
        else df
    )


def filter_timed_observations(
    telemetry: DataFrame, *required_columns: str
) -> DataFrame:
    """Keep rows with a plausible timestamp and a value in each required column.

    Also adds the UTC keys ``service_date``, ``service_hour`` and ``hour_start``.
    """
    epoch_seconds = col("timestamp")
    return telemetry.where(
        timekeys.is_plausible_second(epoch_seconds) & has_values(*required_columns)
    ).withColumns(
        {
            "service_date": timekeys.epoch_to_date(epoch_seconds),
            "service_hour": timekeys.epoch_to_hour(epoch_seconds),
            "hour_start": timekeys.period_start(epoch_seconds, HOUR),
        }
    )


def filter_located_observations(
    telemetry: DataFrame, *required_columns: str
) -> DataFrame:
    """Apply :func:`filter_timed_observations` to the rows with a valid position."""
    return filter_timed_observations(
        telemetry.where(has_valid_position()), *required_columns
    )


def compute_daily_totals(telemetry: DataFrame, *required_columns: str) -> DataFrame:
    """Aggregate the output of :func:`filter_timed_observations` into additive totals per route and service date."""
    return (
        filter_timed_observations(telemetry, *required_columns)
        .groupBy("route_id", "service_date")
        .agg(*partial_aggregates())
    )


def to_delay_facts(
    telemetry: DataFrame,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    time_zone: str = UTC,
    clock: datetime | None = None,
) -> DataFrame:
    """Return one classified delay fact per observation, without filtering or deduplicating."""
    classified = with_service_keys(telemetry, time_zone).withColumns(
        {
            "delay_status": rules.fact_status(),
            "is_delayed": rules.delayed_flag(),
            "ingestion_ts": timekeys.run_timestamp(clock),
        }
    )
    return classified.select(*DELAY_FACTS_SCHEMA)


def roll_up(
    facts: DataFrame, *extra_aggregates: Column, rules: DelayRules = DEFAULT_DELAY_RULES
) -> DataFrame:
    """Compute the measures and any extra aggregates per observed route and hour. Groups with null keys are kept."""
    return with_string_keys(
        facts.groupBy(*ROUTE_HOUR_KEY).agg(
            *measure_aggregates(rules), *extra_aggregates
        )
    )


def with_string_keys(route_hours: DataFrame) -> DataFrame:
    """Format service date and hour as the strings the rollup stores; cheaper after aggregation than per observation."""
    return route_hours.withColumns(
        {
            "service_date": timekeys.format_date(col("service_date")),
            "service_hour": timekeys.format_hour(col("service_hour")),
        }
    )
