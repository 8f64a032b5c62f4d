"""Occupancy imputation for missing or invalid passenger counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log, timestamp_seconds, when

from tramline.functions.readings import MAX_OCCUPANCY, clamp, has_valid_occupancy
from tramline.functions.timekeys import LOCAL_TIME_ZONE, epoch_second
from tramline.models.layers import ROUTE_TIME_GROUPINGS, LayeredMeans, time_of_week
from tramline.operators.telemetry import filter_timed_observations

# Rush hours have a multiplicative effect on occupancy, so the model is fitted on a log scale. The offset
# limits the influence of nearly empty vehicles on that scale.
_OFFSET_RIDERS = 5.0
# Observations within a run are correlated, so a fine-grained group needs several runs of data to be reliable.
_SHRINKAGE = (5, 20, 60)


def impute_occupancy(
    telemetry: DataFrame, split_date: date, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Train on the valid counts before the split date and estimate occupancy for all other timestamped rows.

    ``role`` is IMPUTED where the count is missing or invalid, and TEST where it can validate the estimate.
    """
    event_time = timestamp_seconds("timestamp")
    observations = filter_timed_observations(telemetry).withColumns(
        time_of_week(event_time, time_zone)
    )
    is_valid = has_valid_occupancy().eqNullSafe(True)
    is_training = is_valid & (col("timestamp") < epoch_second(split_date))
    log_occupancy = log(col("occupancy") + _OFFSET_RIDERS)
    model = LayeredMeans.fit(
        observations.where(is_training), log_occupancy, ROUTE_TIME_GROUPINGS, _SHRINKAGE
    )

    estimate = exp("prediction") - _OFFSET_RIDERS
    return model.predict(observations.where(~is_training)).select(
        "vehicle_id",
        "route_id",
        event_time.alias("event_time"),
        "occupancy",
        when(is_valid, "TEST").otherwise("IMPUTED").alias("role"),
        clamp(estimate, 0, MAX_OCCUPANCY).alias("estimated_occupancy"),
    )
