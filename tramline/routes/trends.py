"""Route time series: rolling comparisons, trend lines, gap filling and anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    last,
    lead,
    lit,
    regr_slope,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    unix_seconds,
    when,
)

from tramline.functions.measures import correlation, measure_of_totals
from tramline.functions.readings import has_values
from tramline.functions.timekeys import (
    DAY,
    HOUR,
    is_plausible_second,
    epoch_period_index,
)
from tramline.operators.telemetry import (
    ROUTE_HOUR_KEY,
    compute_daily_totals,
    filter_timed_observations,
)


def compute_daily_trends(telemetry: DataFrame) -> DataFrame:
    """Compare each route's daily measures with the previous day, the trailing week and the week before that.

    Windows span calendar days, so missing days do not extend them. Observations in a window are weighted equally.
    """
    route_window = Window.partitionBy("route_id").orderBy("day")

    def compute_rolling_ratio(
        numerator: str, denominator: str, start_offset: int, end_offset: int
    ) -> Column:
        frame = route_window.rangeBetween(start_offset, end_offset)
        return try_divide(F.sum(numerator).over(frame), F.sum(denominator).over(frame))

    delay_cols = ("delay_seconds_sum", "delay_seconds_count")
    on_time_cols = ("on_time_count", "total_observations")
    daily_totals = compute_daily_totals(telemetry, "route_id").withColumn(
        "day", unix_date("service_date")
    )
    return daily_totals.select(
        "route_id",
        "service_date",
        col("total_observations").alias("observations"),
        measure_of_totals("avg_delay_seconds"),
        measure_of_totals("pct_on_time"),
        compute_rolling_ratio(*delay_cols, -1, -1).alias("avg_delay_prev_day"),
        compute_rolling_ratio(*delay_cols, -6, 0).alias("avg_delay_7d"),
        compute_rolling_ratio(*on_time_cols, -6, 0).alias("pct_on_time_7d"),
        compute_rolling_ratio(*delay_cols, -13, -7).alias("avg_delay_prior_7d"),
        compute_rolling_ratio(*on_time_cols, -13, -7).alias("pct_on_time_prior_7d"),
    )


def compute_daily_delays(telemetry: DataFrame) -> DataFrame:
    """Compute the mean ``delay`` per route and epoch ``day``, omitting days without delay data."""
    return compute_daily_totals(telemetry, "route_id", "delay_seconds").select(
        "route_id",
        unix_date("service_date").alias("day"),
        measure_of_totals("avg_delay_seconds").alias("delay"),
    )


def fit_trend_lines(
    telemetry: DataFrame, min_days: int = 3, max_clock_skew: int = 7 * DAY
) -> DataFrame:
    """Fit a least-squares line to each route's daily delays.

    Events more than ``max_clock_skew`` seconds from their ingest time are excluded, because a single
    outlier dated 1970 would dominate the slope.
    """
    ingest_seconds = unix_seconds("ingest_time")
    is_within_skew = col("timestamp").between(
        ingest_seconds - max_clock_skew, ingest_seconds + max_clock_skew
    )
    slope = regr_slope("delay", "day")
    return (
        compute_daily_delays(telemetry.where(is_within_skew))
        .groupBy("route_id")
        .agg(
            count("*").alias("days"),
            date_from_unix_date(F.min("day")).alias("first_date"),
            slope.alias("slope_per_day"),
            (avg("delay") + slope * (F.min("day") - avg("day"))).alias("start_delay"),
            F.pow(correlation("day", "delay"), 2).alias("r_squared"),
        )
        .where(col("days") >= min_days)
    )


def build_dense_hourly_series(telemetry: DataFrame) -> DataFrame:
    """Build an hourly series per route over the full ingest time range, forward-filling the last known delay.

    Each populated hour is exploded to cover the gap after it, which avoids joining against a route-hour grid.
    """
    ingest_hour = epoch_period_index(unix_seconds("ingest_time"), HOUR)
    hour_bounds = telemetry.agg(F.min(ingest_hour), F.max(ingest_hour)).first()
    first_hour, last_hour = (lit(hour).cast("bigint") for hour in hour_bounds)

    # Bucket out-of-range rows into the hour before the range. That hour is not emitted, but the route still appears.
    event_hour = epoch_period_index(col("timestamp"), HOUR)
    is_in_range = is_plausible_second(col("timestamp")) & event_hour.between(
        first_hour, last_hour
    )
    sparse_series = (
        telemetry.where(has_values("route_id"))
        .groupBy(
            "route_id",
            when(is_in_range, event_hour).otherwise(first_hour - 1).alias("hour"),
        )
        .agg(
            count("*").alias("rows"),
            avg(when(is_in_range, col("delay_seconds"))).alias("delay"),
        )
    )
    route_window = Window.partitionBy("route_id").orderBy("hour")
    intervals = sparse_series.withColumns(
        {
            "known": last(
                when(has_values("delay"), struct("hour", "delay")), True
            ).over(route_window),
            "from_hour": when(
                row_number().over(route_window) == 1, first_hour
            ).otherwise(col("hour")),
            "to_hour": coalesce(lead("hour").over(route_window) - 1, last_hour),
        }
    )
    slots = intervals.where("from_hour <= to_hour").withColumn(
        "slot", explode(sequence("from_hour", "to_hour"))
    )
    return slots.selectExpr(
        "route_id",
        f"timestamp_seconds(slot * {HOUR}) AS hour_start",
        "if(slot = hour, rows, 0) AS observations",
        "if(slot = hour, delay, NULL) AS avg_delay_seconds",
        "if(slot >= hour, known.delay, NULL) AS last_known_delay",
        "if(slot >= hour, int(slot - known.hour), NULL) AS hours_since_known",
    )


def detect_hourly_anomalies(
    telemetry: DataFrame,
    baseline_days: int = 14,
    min_days: int = 5,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Flag anomalous hourly mean delays by z-score against the same route and hour on preceding days."""
    hourly_delays = (
        filter_timed_observations(telemetry, "route_id", "delay_seconds")
        .groupBy(*ROUTE_HOUR_KEY)
        .agg(avg("delay_seconds").alias("avg_delay_seconds"))
        .withColumn("day", unix_date("service_date"))
    )
    lookback = (
        Window.partitionBy("route_id", "service_hour")
        .orderBy("day")
        .rangeBetween(-baseline_days, -1)
    )
    baseline_aggs = {
        "baseline_days": count,
        "baseline_mean": avg,
        "baseline_stddev": stddev_samp,
    }
    z_score = expr("try_divide(avg_delay_seconds - baseline_mean, baseline_stddev)")
    return (
        hourly_delays.withColumns(
            {
                name: fn("avg_delay_seconds").over(lookback)
                for name, fn in baseline_aggs.items()
            }
        )
        .withColumn("z_score", when(col("baseline_days") >= min_days, z_score))
        .withColumn("is_anomaly", (F.abs("z_score") > max_z_score).eqNullSafe(True))
        .drop("day")
    )
