"""Route rankings by daily and chronic delay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    unix_date,
)

from tramline.operators.ranking import with_dense_rank
from tramline.operators.telemetry import (
    ROUTE_HOUR_KEY,
    compute_daily_totals,
    filter_timed_observations,
)
from tramline.sources.scratch import materialize

CHRONIC_SHARE = 0.5
CHRONIC_MIN_DAYS = 5


def is_chronic(days_col: str, late_share_col: str) -> Column:
    """Check whether the day count and the share of late days both meet the chronic delay thresholds."""
    return (col(days_col) >= CHRONIC_MIN_DAYS) & (col(late_share_col) >= CHRONIC_SHARE)


def rank_chronic_routes(
    telemetry: DataFrame, on_time_target: float = 0.5, min_observations: int = 10
) -> DataFrame:
    """Rank routes by the share of their rated days that miss the on-time target.

    A day is rated if it has at least ``min_observations``. A streak counts consecutive calendar days.
    """
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the streak id.
    row_num = row_number().over(
        Window.partitionBy("route_id").orderBy("is_bad", "service_date")
    )
    streaks = (
        compute_daily_totals(telemetry, "route_id")
        .where(col("total_observations") >= min_observations)
        .withColumn(
            "is_bad", col("on_time_count") < col("total_observations") * on_time_target
        )
        .withColumn("streak", unix_date("service_date") - row_num)
        .groupBy("route_id", "is_bad", "streak")
        .agg(count("*").alias("days"), count_if("is_bad").alias("bad"))
    )
    route_stats = streaks.groupBy("route_id").agg(
        F.sum("days").alias("rated_days"),
        F.sum("bad").alias("bad_days"),
        (F.sum("bad") / F.sum("days")).alias("bad_share"),
        F.max("bad").alias("longest_bad_streak"),
    )
    flagged = materialize(
        route_stats.withColumn("is_chronic", is_chronic("rated_days", "bad_share")),
        "routes",
    )
    return with_dense_rank(flagged, "bad_share", "delay_rank")


def rank_worst_routes(
    telemetry: DataFrame, top_n: int = 5, min_observations: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` routes by mean delay, with each route's most delayed hour."""
    hourly_totals = (
        filter_timed_observations(telemetry, "route_id", "delay_seconds")
        .groupBy(*ROUTE_HOUR_KEY)
        .agg(count("*").alias("rows"), F.sum("delay_seconds").alias("delay_sum"))
    )
    daily_stats = hourly_totals.groupBy("service_date", "route_id").agg(
        expr("sum(rows) AS observations"),
        expr("sum(delay_sum) / sum(rows) AS avg_delay_seconds"),
        expr(
            "max_by(service_hour, struct(delay_sum / rows, -service_hour)) AS worst_hour"
        ),
    )
    # Spark also applies the ``place`` limit before the shuffle, so no task receives all routes for a day.
    rank_window = Window.partitionBy("service_date").orderBy(
        desc("avg_delay_seconds"), "route_id"
    )
    return (
        daily_stats.where(col("observations") >= min_observations)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "service_date",
            "place",
            "route_id",
            "observations",
            "avg_delay_seconds",
            "worst_hour",
        )
    )
