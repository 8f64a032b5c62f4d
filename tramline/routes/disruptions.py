"""When a route counts as disrupted, and its past disruptions. The live alerts apply the same rule."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    row_number,
    timestamp_seconds,
    when,
)

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.measures import sum_columns
from tramline.functions.timekeys import epoch_period_index
from tramline.operators.telemetry import filter_timed_observations


@dataclass(frozen=True)
class DisruptionRule:
    """A route is disrupted in a window that has enough reports, enough of which are severely late."""

    window_seconds: int = 900
    min_observations: int = 5
    min_severe_share: float = 0.5

    def holds(self) -> Column:
        """The test on a row of :func:`severity_totals`."""
        observations = col("observations")
        mostly_severe = (
            col("severe_observations") >= observations * self.min_severe_share
        )
        return (observations >= self.min_observations) & mostly_severe


DEFAULT_DISRUPTION_RULE = DisruptionRule()


def severity_totals(rules: DelayRules = DEFAULT_DELAY_RULES) -> list[Column]:
    return [
        count("*").alias("observations"),
        count_if(rules.is_severe()).alias("severe_observations"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    ]


def summed_severity_totals() -> list[Column]:
    worst = F.max("max_delay_seconds").alias("max_delay_seconds")
    return [*sum_columns("observations", "severe_observations"), worst]


def detect_episodes(
    telemetry: DataFrame, rule: DisruptionRule = DEFAULT_DISRUPTION_RULE
) -> DataFrame:
    """Each unbroken run of a route's disrupted clock windows, with its depth and the vehicles caught in it."""
    slot = epoch_period_index(col("timestamp"), rule.window_seconds).alias("slot")
    severely_late = when(DEFAULT_DELAY_RULES.is_severe(), col("vehicle_id")).alias(
        "late_vehicle"
    )
    observations = filter_timed_observations(telemetry, "route_id")
    counted = observations.groupBy("route_id", slot, severely_late).agg(
        *severity_totals()
    )
    # The join below would add this filter to one use only, and the two could then not share their scan.
    per_vehicle = counted.where("slot IS NOT NULL")

    place = row_number().over(Window.partitionBy("route_id").orderBy("slot"))
    disrupted = (
        per_vehicle.groupBy("route_id", "slot")
        .agg(*summed_severity_totals())
        .where(rule.holds())
        .select("route_id", "slot", (col("slot") - place).alias("episode"))
    )
    return (
        per_vehicle.join(disrupted, ["route_id", "slot"])
        .groupBy("route_id", "episode")
        .agg(
            timestamp_seconds(F.min("slot") * rule.window_seconds).alias("start_time"),
            timestamp_seconds((F.max("slot") + 1) * rule.window_seconds).alias(
                "end_time"
            ),
            *sum_columns("observations", "severe_observations"),
            count_distinct("late_vehicle").alias("vehicles_affected"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
        .drop("episode")
    )
