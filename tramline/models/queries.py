"""Model queries over a data directory. Predictive models train on the data before ``split_date``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tramline.models.arrivals import ArrivalModel
from tramline.models.attribution import attribute_delay
from tramline.models.early_warning import early_warnings
from tramline.models.forecast import backtest_delay_forecast
from tramline.models.occupancy import impute_occupancy
from tramline.models.profiles import cluster_route_profiles
from tramline.models.regression import fit_delay_regression
from tramline.operators.snapshots import get_current_stops
from tramline.operators.telemetry import with_message_fields
from tramline.sources.dataset import load, load_telemetry
from tramline.sources.scratch import materialize

SPLIT_DATE = date(2024, 11, 4)


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose delay into route, vehicle and hour-of-day effects."""
    return attribute_delay(load_telemetry(spark, data_dir))


def delay_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress delay on speed, occupancy, a weekend indicator and time of day."""
    return fit_delay_regression(load_telemetry(spark, data_dir))


def route_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into four clusters of similar performance."""
    return cluster_route_profiles(load_telemetry(spark, data_dir))


def route_delay_forecast(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Return the predicted and actual hourly delays for each route."""
    return backtest_delay_forecast(load_telemetry(spark, data_dir), split_date)


def severe_delay_early_warning(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Estimate the risk that a vehicle will be severely late within 15 minutes."""
    return early_warnings(load_telemetry(spark, data_dir), split_date)


def occupancy_imputation(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Estimate the number of passengers on board."""
    return impute_occupancy(load_telemetry(spark, data_dir), split_date)


def stop_arrival_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stop arrivals for pending messages, using paths and travel times from historical telemetry."""
    stops = get_current_stops(load(spark, data_dir, "feed_stops"))
    model = ArrivalModel.fit(load_telemetry(spark, data_dir), stops)
    # Materialize so that each filter on a parsed field does not parse the payload again.
    messages = materialize(
        with_message_fields(load(spark, data_dir, "telemetry_messages")).drop("value"),
        "live",
    )
    return model.predict(messages)
