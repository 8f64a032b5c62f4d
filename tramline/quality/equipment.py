"""Root cause checks for bad telemetry: faulty sensors, mistyped route ids and ingestion outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    lit,
    lower,
    nullif,
    sequence,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
)

from tramline.functions.readings import (
    has_valid_occupancy,
    has_valid_position,
    has_valid_speed,
    has_values,
)
from tramline.functions.timekeys import DAY, HOUR, MINUTE, epoch_period_index
from tramline.operators.sequences import sessionize
from tramline.operators.telemetry import filter_timed_observations
from tramline.sources.scratch import materialize


def compute_sensor_health(
    telemetry: DataFrame, min_reports: int = 20, max_fault_rate: float = 0.5
) -> DataFrame:
    """Compute each sensor's rate of missing or invalid readings per vehicle, and list the sensors that need service.

    A clock reading is invalid if it is more than a minute ahead of the ingest time or more than a week behind.
    """
    ingest_seconds = unix_seconds("ingest_time")
    sensor_checks = {
        "clock": col("timestamp").between(
            ingest_seconds - 7 * DAY, ingest_seconds + MINUTE
        ),
        "position": has_valid_position(),
        "speed": has_valid_speed(),
        "occupancy": has_valid_occupancy(),
    }
    report_count = count("*")
    fault_rates = {
        sensor: (report_count - count_if(is_valid)) / report_count
        for sensor, is_valid in sensor_checks.items()
    }
    faulty_sensors = [
        when((report_count >= min_reports) & (rate > max_fault_rate), sensor)
        for sensor, rate in fault_rates.items()
    ]
    return (
        telemetry.where(has_values("vehicle_id"))
        .groupBy("vehicle_id")
        .agg(
            report_count.alias("reports"),
            *(
                rate.alias(f"pct_faulty_{sensor}")
                for sensor, rate in fault_rates.items()
            ),
            nullif(concat_ws(",", *faulty_sensors), lit("")).alias("needs_service"),
        )
    )


def find_unlisted_routes(telemetry: DataFrame, routes: DataFrame) -> DataFrame:
    """Find reported route ids that appear in no snapshot, so their data is missing from the intended route's metrics.

    ``probable_route_id`` is the listed id that differs only in case or surrounding spaces, if there is exactly one.
    """
    normalized_id = lower(trim("route_id"))
    listed_ids = routes.select("route_id").distinct()
    probable_matches = listed_ids.groupBy(normalized_id.alias("spelling")).agg(
        when(count("*") == 1, F.min("route_id")).alias("probable_route_id")
    )
    return (
        telemetry.where(has_values("route_id"))
        .groupBy("route_id")
        .agg(
            count("*").alias("observations"),
            count_distinct("vehicle_id").alias("vehicles"),
            F.max("ingest_time").alias("last_seen"),
        )
        .join(listed_ids, "route_id", "left_anti")
        .withColumn("spelling", normalized_id)
        .join(probable_matches, "spelling", "left")
        .drop("spelling")
    )


def detect_outages(
    telemetry: DataFrame,
    min_gap_minutes: int = 10,
    catch_up_minutes: int = 15,
    min_vehicles: int = 3,
) -> DataFrame:
    """Find ingestion gaps, in whole minutes, during which vehicles produced reports that arrived later.

    After an outage, the backlog of all vehicles arrives together, whereas vehicles that lost connectivity
    upload independently. A gap is therefore an OUTAGE only if at least ``min_vehicles``, and at least half of
    those affected, caught up within ``catch_up_minutes``; otherwise it is a LATE_UPLOAD. Gaps without delayed
    reports, such as overnight, are omitted.
    """
    ingest_seconds = unix_seconds("ingest_time")
    active_minutes = telemetry.select(
        (epoch_period_index(ingest_seconds, MINUTE) * MINUTE).alias("timestamp")
    ).distinct()
    # Sessions are at least ``min_gap_minutes`` apart, so the time range bounds the size of this unpartitioned window.
    next_session_start = lead("start_second").over(Window.orderBy("start_second"))
    gaps = sessionize(active_minutes, [], min_gap_minutes * MINUTE, {}).select(
        (col("end_second") + MINUTE).alias("stopped"),
        next_session_start.alias("resumed"),
    )
    hours = sequence(
        epoch_period_index(col("stopped"), HOUR),
        epoch_period_index(col("resumed"), HOUR),
    )
    gap_hours = materialize(gaps.withColumn("hour", explode(hours)), "silences")

    is_caught_up = ingest_seconds < col("resumed") + catch_up_minutes * MINUTE
    is_outage = col("vehicles_caught_up") >= greatest(
        lit(min_vehicles), col("vehicles") / 2
    )
    return (
        filter_timed_observations(telemetry)
        .join(gap_hours, epoch_period_index(col("timestamp"), HOUR) == col("hour"))
        .where(
            expr("timestamp >= stopped AND timestamp < resumed")
            & (ingest_seconds >= col("resumed"))
        )
        .groupBy(
            timestamp_seconds("stopped").alias("start_time"),
            timestamp_seconds("resumed").alias("end_time"),
        )
        .agg(
            count("*").alias("delayed_reports"),
            count_distinct("vehicle_id").alias("vehicles"),
            count_distinct(when(is_caught_up, col("vehicle_id"))).alias(
                "vehicles_caught_up"
            ),
        )
        .withColumn("kind", when(is_outage, "OUTAGE").otherwise("LATE_UPLOAD"))
    )
