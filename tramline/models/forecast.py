"""Forecasting each route's hourly mean delay."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    lit,
    sinh,
    unix_seconds,
)

from tramline.functions.timekeys import LOCAL_TIME_ZONE, epoch_second
from tramline.models.layers import ROUTE_TIME_GROUPINGS, LayeredMeans, time_of_week
from tramline.operators.telemetry import filter_timed_observations
from tramline.sources.scratch import materialize

log = logging.getLogger(__name__)

# Delays are averaged on an asinh scale, roughly linear up to this value and logarithmic beyond it, so that
# a few outlier hours do not inflate the forecast for typical ones.
_LINEAR_SECONDS = 100.0
_SHRINKAGE = (0.5, 20, 6)


@dataclass(frozen=True)
class ForecastErrors:
    """Mean absolute errors in seconds, or ``None`` if there are no test cases."""

    cases: int
    model: float | None
    baseline: float | None


def backtest_delay_forecast(
    telemetry: DataFrame,
    split_date: date,
    time_zone: str = LOCAL_TIME_ZONE,
    min_observations: int = 5,
) -> DataFrame:
    """Train on the route-hours before the split date, forecast the remaining ones and log the errors.

    ``baseline_delay`` is the unweighted mean of the route's hourly delays in the training period.
    """
    route_hours = materialize(
        filter_timed_observations(telemetry, "route_id", "delay_seconds")
        .groupBy("route_id", "hour_start")
        .agg(
            count("*").alias("observations"), avg("delay_seconds").alias("actual_delay")
        )
        .where(col("observations") >= min_observations)
        .withColumns(time_of_week(col("hour_start"), time_zone)),
        "route-hours",
    )
    is_training = unix_seconds("hour_start") < epoch_second(split_date)
    training = route_hours.where(is_training)
    scaled_delay = asinh(col("actual_delay") / _LINEAR_SECONDS)
    model = LayeredMeans.fit(training, scaled_delay, ROUTE_TIME_GROUPINGS, _SHRINKAGE)

    route_means = training.groupBy("route_id").agg(
        avg("actual_delay").alias("route_mean")
    )
    baseline = coalesce(
        "route_mean", training.agg(avg("actual_delay")).scalar(), lit(0.0)
    )
    forecast = materialize(
        model.predict(route_hours.where(~is_training))
        .join(route_means, "route_id", "left")
        .select(
            "route_id",
            "hour_start",
            "actual_delay",
            baseline.alias("baseline_delay"),
            (sinh("prediction") * _LINEAR_SECONDS).alias("predicted_delay"),
        ),
        "forecast",
    )
    # WARNING is the lowest level that is emitted when logging is not configured.
    log.warning(
        "delay forecast from %s on: %s", split_date, compute_forecast_errors(forecast)
    )
    return forecast


def compute_forecast_errors(forecast: DataFrame) -> ForecastErrors:
    mae_exprs = [
        f"avg(abs({column} - actual_delay))"
        for column in ("predicted_delay", "baseline_delay")
    ]
    return ForecastErrors(*forecast.selectExpr("count(*)", *mae_exprs).first())
