"""Transfer pairs and station clusters of nearby stops, within and across feeds.

``stops`` has the schema returned by :func:`tramline.operators.snapshots.get_current_stops`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tramline.operators.clusters import with_clusters
from tramline.operators.snapshots import STOP_KEY
from tramline.operators.spatial import join_within_radius
from tramline.session import repartition_evenly


def find_transfer_pairs(
    stops: DataFrame, walking_distance_m: float = 400.0
) -> DataFrame:
    """Return every ordered pair of distinct stops within walking distance."""
    locations = stops.select(*STOP_KEY, "lat", "lon")
    pairs = join_within_radius(
        repartition_evenly(locations, *STOP_KEY).toDF(
            "from_feed_id", "from_stop_id", "lat", "lon"
        ),
        locations.toDF("to_feed_id", "to_stop_id", "other_lat", "other_lon"),
        walking_distance_m,
    )
    transfers = pairs.where("from_feed_id != to_feed_id OR from_stop_id != to_stop_id")
    return transfers.select(
        "from_feed_id", "from_stop_id", "to_feed_id", "to_stop_id", "distance_m"
    )


def cluster_stops_into_stations(
    stops: DataFrame, link_distance_m: float = 100.0
) -> DataFrame:
    """Assign stops to stations by single-linkage clustering. A station is identified by its lowest stop key."""
    clustered = with_clusters(stops, link_distance_m)
    stations = clustered.groupBy("cluster").agg(
        F.min(struct(*STOP_KEY)).alias("name"), count("*").alias("station_size")
    )
    return clustered.join(stations, "cluster").selectExpr(
        *STOP_KEY,
        "name.feed_id AS station_feed_id",
        "name.stop_id AS station_stop_id",
        "station_size"
    )
