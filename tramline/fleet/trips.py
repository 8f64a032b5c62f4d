"""Run-to-trip matching and detection of chronically late trips.

Telemetry has no trip ID, so a run's scheduled departure is inferred as its start time minus its reported delay
and then matched against the timetable's departures for its route.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    min_by,
    pmod,
    struct,
    unix_seconds,
    when,
)

from tramline.fleet.runs import vehicle_runs
from tramline.functions.delay import DEFAULT_DELAY_RULES
from tramline.functions.timekeys import (
    DAY,
    LOCAL_TIME_ZONE,
    epoch_to_date,
    epoch_period_index,
    to_local_epoch_seconds,
)
from tramline.operators.gathering import apply_per_key
from tramline.operators.sequences import with_time_window_columns
from tramline.routes.rankings import is_chronic
from tramline.schedule.timetable import DATED_TRIP_KEY
from tramline.session import shuffled
from tramline.sources.scratch import materialize

MATCH_TOLERANCE_SECONDS = 300

# Unmatched runs are grouped into 15-minute buckets by start time.
_TIME_BUCKET_SECONDS = 900


def match_runs_to_trips(
    telemetry: DataFrame, timetable: DataFrame, tolerance: int = MATCH_TOLERANCE_SECONDS
) -> DataFrame:
    """Match each run to the trip on its route whose first-stop departure is nearest to the run's ``due`` time.

    ``due`` is the inferred scheduled departure in epoch seconds. The trip columns ``feed_id``, ``service_date``,
    ``trip_id`` and ``departure_seconds`` are null if no trip departs within ``tolerance`` seconds. Equidistant
    departures resolve to the earlier one. If several trips depart in the same second, the first by feed and trip ID
    is selected and ``rival_trip_id`` identifies the last.
    """
    scheduled_start = unix_seconds("start_time") - col("first_delay")
    reports_df = telemetry.select(
        "vehicle_id", "route_id", "timestamp", "delay_seconds"
    ).where("vehicle_id IS NOT NULL")
    runs_df = materialize(
        apply_per_key(reports_df, ["vehicle_id"], vehicle_runs).withColumn(
            "due", scheduled_start
        ),
        "runs",
    )

    first_stop_time = min_by(
        struct("departure_seconds", "departs_at"), "stop_sequence"
    ).alias("first")
    departures_df = timetable.groupBy(*DATED_TRIP_KEY, "route_id").agg(first_stop_time)
    departures_df = departures_df.selectExpr(
        "route_id",
        "unix_seconds(first.departs_at) AS timestamp",
        "struct(feed_id, trip_id, service_date, first.departure_seconds) AS trip",
    )
    timeline_df = (
        departures_df.union(runs_df.selectExpr("route_id", "due", "NULL"))
        .groupBy("route_id", "timestamp")
        .agg(
            F.min("trip").alias("trip"),
            expr("nullif(max(trip), min(trip)).trip_id AS rival_trip_id"),
        )
    )

    def get_adjacent_departures(window: WindowSpec) -> dict[str, Column]:
        departure_expr = (
            "if(trip IS NULL, NULL, struct(timestamp AS leaves, trip, rival_trip_id))"
        )
        previous_departure = expr(f"last({departure_expr}) IGNORE NULLS").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            "before": previous_departure,
            "after": expr(f"lead({departure_expr}) IGNORE NULLS").over(window),
        }

    is_next_closer = (
        "before IS NULL OR after.leaves - timestamp < timestamp - before.leaves"
    )
    matches_df = (
        with_time_window_columns(
            timeline_df,
            ["route_id"],
            get_adjacent_departures,
            before=tolerance,
            after=tolerance,
        )
        .selectExpr(
            "route_id",
            "timestamp AS due",
            f"if({is_next_closer}, after, before) AS match",
        )
        .where(F.abs(col("match.leaves") - col("due")) <= tolerance)
        .select("route_id", "due", "match.trip.*", "match.rival_trip_id")
    )
    return runs_df.join(shuffled(matches_df), ["route_id", "due"], "left")


def summarize_trip_lateness(
    telemetry: DataFrame,
    timetable: DataFrame,
    time_zone: str = LOCAL_TIME_ZONE,
    min_days: int = 3,
) -> DataFrame:
    """Return one row per matched trip with its late-day count. Each run is counted in exactly one row.

    A day is late if the mean delay of the trip's runs fails the on-time rule. ``scheduled_departure`` comes from
    the trip's latest observed date, and ``rival_trip_id`` is an alternative trip for an ambiguous match. Unmatched
    runs are grouped by route and 15-minute bucket in ``time_zone``, with ``is_scheduled`` set to false. ``is_rare``
    flags rows observed on fewer than ``min_days`` days.
    """
    local_start = to_local_epoch_seconds(col("start_time"), time_zone)
    time_bucket = when(
        isnull("trip_id"),
        epoch_period_index(pmod(local_start, DAY), _TIME_BUCKET_SECONDS)
        * _TIME_BUCKET_SECONDS,
    )
    trip_key = ["route_id", "feed_id", "trip_id", "slot"]
    daily_df = (
        match_runs_to_trips(telemetry, timetable)
        .withColumns(
            {
                "slot": time_bucket,
                "service_date": coalesce("service_date", epoch_to_date(local_start)),
            }
        )
        .groupBy(*trip_key, "service_date")
        .agg(
            count("*").alias("runs"),
            expr("sum(round(avg_delay_seconds * points)) / sum(points) AS delay"),
            expr("max(coalesce(departure_seconds, slot)) DIV 60 AS minute"),
            F.max("rival_trip_id").alias("rival_trip_id"),
        )
    )
    is_late = ~DEFAULT_DELAY_RULES.is_on_time("delay")
    summary_df = daily_df.groupBy(*trip_key).agg(
        expr(
            "max_by(format_string('%02d:%02d', minute DIV 60, minute % 60), service_date) AS scheduled_departure"
        ),
        F.max("rival_trip_id").alias("rival_trip_id"),
        F.sum("runs").alias("runs"),
        count("*").alias("observed_days"),
        count_if(is_late).alias("late_days"),
        avg(is_late.cast("int")).alias("late_share"),
        avg("delay").alias("avg_delay_seconds"),
    )
    flags = {
        "is_scheduled": isnotnull("trip_id"),
        "is_rare": col("observed_days") < min_days,
        "is_chronic": is_chronic("observed_days", "late_share"),
    }
    return summary_df.withColumns(flags).drop("slot")
