"""Data quality checks for raw telemetry: rule violations, key conflicts, ingest lag and label consistency."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    split,
    unix_seconds,
    when,
)

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.measures import sum_if
from tramline.functions.readings import (
    has_valid_occupancy,
    has_valid_position,
    has_valid_speed,
    has_values,
)
from tramline.functions.timekeys import (
    DAY,
    HOUR,
    is_plausible_second,
    epoch_period_index,
    period_start,
    service_date,
)
from tramline.operators.ranking import exact_percentiles
from tramline.schemas import MESSAGE_SCHEMA, REQUIRED_FIELDS
from tramline.session import run_concurrently
from tramline.sources.parquet import read_table, replace_table
from tramline.sources.scratch import materialize


def violation_conditions() -> dict[str, Column]:
    """Map each validation rule name to a condition that is true when a telemetry row violates it."""
    return {
        **{f"null_{field}": isnull(field) for field in REQUIRED_FIELDS},
        "bad_timestamp": ~is_plausible_second(col("timestamp")),
        "bad_position": has_values("lat", "lon") & ~has_valid_position(),
        "bad_speed": ~has_valid_speed(),
        "bad_occupancy": ~has_valid_occupancy(),
    }


def validate_telemetry(
    telemetry: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the clean table with valid rows and the quarantine table with the rest, plus ``broken_rules``.

    Returns violation counts per rule and ingest date for the stored rows. A row counts toward every rule it violates.
    """
    spark = telemetry.sparkSession
    rules = violation_conditions()
    is_rejected = reduce(operator.or_, rules.values()).eqNullSafe(True)
    violations = split(
        concat_ws(",", *(when(condition, name) for name, condition in rules.items())),
        ",",
    )
    run_concurrently(
        spark,
        lambda: replace_table(telemetry.where(~is_rejected), clean_path),
        lambda: replace_table(
            telemetry.where(is_rejected).withColumn("broken_rules", violations),
            quarantine_path,
        ),
    )

    audit_schema = {"ingest_time": "timestamp", "broken_rules": "array<string>"}
    stored = read_table(spark, clean_path, audit_schema).union(
        read_table(spark, quarantine_path, audit_schema)
    )
    return stored.groupBy(service_date(col("ingest_time")).alias("ingest_date")).agg(
        count("*").alias("checked"),
        *(count_if(array_contains("broken_rules", name)).alias(name) for name in rules),
        count("broken_rules").alias("rejected"),
        count_if(isnull("broken_rules")).alias("accepted"),
    )


def find_key_conflicts(telemetry: DataFrame) -> DataFrame:
    """Find duplicate ``(vehicle_id, timestamp)`` keys: RESENT if the messages are identical, otherwise CONFLICT."""
    variants = (
        telemetry.where(has_values("vehicle_id", "timestamp"))
        .groupBy(*MESSAGE_SCHEMA)
        .agg(
            count("*").alias("rows"),
            F.min("ingest_time").alias("first"),
            F.max("ingest_time").alias("last"),
        )
    )
    return (
        variants.groupBy("vehicle_id", "timestamp")
        .agg(
            F.sum("rows").alias("copies"),
            count("*").alias("variants"),
            when(count("*") == 1, "RESENT").otherwise("CONFLICT").alias("kind"),
            F.min("first").alias("first_ingest_time"),
            F.max("last").alias("last_ingest_time"),
        )
        .where("copies > 1")
    )


def profile_ingest_lag(telemetry: DataFrame) -> DataFrame:
    """Compute lag statistics per ingest hour, with counts of late rows and the earlier dates they affect."""
    ingest_seconds = unix_seconds("ingest_time")
    event_seconds = when(is_plausible_second(col("timestamp")), col("timestamp"))
    event_day = epoch_period_index(event_seconds, DAY)
    by_lag = telemetry.groupBy(
        period_start(ingest_seconds, HOUR).alias("ingest_hour_start"),
        (ingest_seconds - event_seconds).alias("lag"),
        (
            epoch_period_index(event_seconds, HOUR)
            < epoch_period_index(ingest_seconds, HOUR)
        ).alias("is_late"),
        when(event_day < epoch_period_index(ingest_seconds, DAY), event_day).alias(
            "earlier_day"
        ),
    )
    lag_counts = materialize(by_lag.count(), "lags")
    lag_stats = exact_percentiles(
        lag_counts,
        ["ingest_hour_start"],
        "lag",
        {"p50_lag_seconds": 50, "p95_lag_seconds": 95},
        F.max("lag").alias("max_lag_seconds"),
        F.sum("count").alias("total_rows"),
        sum_if(isnull("lag"), "count").alias("untimed_rows"),
        weight="count",
    )
    late_counts = (
        lag_counts.where("is_late")
        .groupBy("ingest_hour_start")
        .agg(
            F.sum("count").alias("late_rows"),
            count_distinct("earlier_day").alias("earlier_dates"),
        )
    )
    return lag_stats.join(late_counts, "ingest_hour_start", "left").selectExpr(
        "ingest_hour_start",
        "total_rows",
        "untimed_rows",
        "p50_lag_seconds",
        "p95_lag_seconds",
        "max_lag_seconds",
        "coalesce(late_rows, 0) AS late_rows",
        "coalesce(earlier_dates, 0) AS earlier_dates",
    )


def compare_delay_rules(
    telemetry: DataFrame, rules: DelayRules = DEFAULT_DELAY_RULES
) -> DataFrame:
    """Compute the count and share of each combination of live, fact and rollup labels per route."""
    labels = {
        "live_status": rules.live_status(),
        "fact_status": rules.fact_status(),
        "is_delayed": rules.delayed_flag(),
        "on_time_flag": rules.on_time_flag(),
        "severe_flag": rules.severe_flag(),
    }
    label_counts = (
        telemetry.withColumns(labels)
        .groupBy("route_id", *labels)
        .agg(count("*").alias("observations"))
    )
    route_total = F.sum("observations").over(Window.partitionBy("route_id"))
    return label_counts.withColumn("share_of_route", col("observations") / route_total)
