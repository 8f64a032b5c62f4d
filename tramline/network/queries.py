"""Network report queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tramline.network import connections, segments, shapes, stations, stops
from tramline.operators.snapshots import get_current_stops
from tramline.schedule.queries import dated_timetable
from tramline.sources.dataset import load, load_telemetry
from tramline.sources.scratch import materialize


def stop_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality at every current stop."""
    return stops.stop_punctuality(
        load_telemetry(spark, data_dir), _load_current_stops(spark, data_dir)
    )


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headways between arrivals per route and stop."""
    return stops.stop_headways(
        load_telemetry(spark, data_dir), _load_current_stops(spark, data_dir)
    )


def stop_transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stops within walking distance."""
    return stations.find_transfer_pairs(_load_current_stops(spark, data_dir))


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring stops into stations."""
    return stations.cluster_stops_into_stations(_load_current_stops(spark, data_dir))


def interlined_route_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of routes that share vehicles."""
    return connections.find_interlined_groups(load_telemetry(spark, data_dir))


def route_transfer_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of transfers between connected routes."""
    return connections.compute_transfer_hops(load_telemetry(spark, data_dir))


def interchange_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from any interchange to each reachable grid cell."""
    return connections.compute_interchange_travel_times(load_telemetry(spark, data_dir))


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's paths, one per direction and branch, and their stop sequences."""
    return shapes.build_route_shapes(
        load_telemetry(spark, data_dir), _load_current_stops(spark, data_dir)
    )


def segment_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and actual running times between consecutive timing points."""
    timetable = dated_timetable(spark, data_dir)
    return segments.compute_running_times(
        load_telemetry(spark, data_dir), timetable, _load_current_stops(spark, data_dir)
    )


def _load_current_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(get_current_stops(load(spark, data_dir, "feed_stops")), "stops")
