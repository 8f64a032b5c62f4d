"""Query entry points that run the route reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tramline.routes import (
    disruptions,
    distributions,
    rankings,
    sketches,
    summaries,
    trends,
)
from tramline.sources.dataset import load, load_telemetry
from tramline.sources.parquet import read_table
from tramline.sources.scratch import new_scratch_path


def route_performance_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rollup in the operator's local time zone."""
    return summaries.compute_local_time_performance(load_telemetry(spark, data_dir))


def route_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the hourly dashboard mart, including each route's agency, names and mode."""
    path = new_scratch_path(spark, "mart")
    summaries.publish_mart(
        load_telemetry(spark, data_dir), load(spark, data_dir, "feed_routes"), path
    )
    return read_table(spark, path, summaries.MART_SCHEMA)


def agency_mode_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and subtotals by agency, mode and date."""
    routes = load(spark, data_dir, "feed_routes")
    return summaries.build_agency_mode_cube(load_telemetry(spark, data_dir), routes)


def route_period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance measures by day, week and month."""
    return summaries.compute_period_performance(load_telemetry(spark, data_dir))


def route_week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return punctuality by hour of day and weekday."""
    return summaries.build_week_heatmap(load_telemetry(spark, data_dir))


def rider_weighted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay and crowding measures weighted by occupancy."""
    return summaries.compute_rider_weighted_delay(load_telemetry(spark, data_dir))


def route_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily route performance with the previous day and trailing weeks."""
    return trends.compute_daily_trends(load_telemetry(spark, data_dir))


def route_delay_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each route's daily delay."""
    return trends.fit_trend_lines(load_telemetry(spark, data_dir))


def route_hour_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly delay series per route."""
    return trends.build_dense_hourly_series(load_telemetry(spark, data_dir))


def route_hour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each route's hourly delay against its baseline for that hour of day."""
    return trends.detect_hourly_anomalies(load_telemetry(spark, data_dir))


def chronic_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by the share of days that miss the on-time target."""
    return rankings.rank_chronic_routes(load_telemetry(spark, data_dir))


def worst_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five most delayed routes."""
    return rankings.rank_worst_routes(load_telemetry(spark, data_dir))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical disruption episodes per route."""
    return disruptions.detect_episodes(load_telemetry(spark, data_dir))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact delay percentiles per route."""
    return distributions.compute_delay_percentiles(load_telemetry(spark, data_dir))


def punctuality_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's on-time share at several delay thresholds."""
    return distributions.compute_punctuality_by_threshold(
        load_telemetry(spark, data_dir)
    )


def delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of delay, speed and occupancy per route."""
    return distributions.compute_sensor_correlations(load_telemetry(spark, data_dir))


def route_delay_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delay correlations between routes in the same feed."""
    routes = load(spark, data_dir, "feed_routes")
    return distributions.compute_route_delay_correlations(
        load_telemetry(spark, data_dir), routes
    )


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per week from stored daily sketches."""
    path = new_scratch_path(spark, "vehicle-sketches")
    sketches.store_vehicle_sketches(load_telemetry(spark, data_dir), path)
    return sketches.estimate_weekly_active_vehicles(spark, path)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly median and tail delays."""
    return sketches.estimate_weekly_delay_quantiles(load_telemetry(spark, data_dir))
