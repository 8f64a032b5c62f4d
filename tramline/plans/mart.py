"""The dashboard data mart, which joins the outputs of the telemetry and schedule pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tramline.functions.measures import MEASURES
from tramline.functions.readings import has_values
from tramline.operators.ranking import select_max_per_key
from tramline.operators.snapshots import ROUTE_DETAILS
from tramline.plans.schedules import ingest_feeds, read_curated
from tramline.plans.telemetry import refresh_lake
from tramline.schemas import GTFS_TABLES
from tramline.session import run_concurrently
from tramline.sources import parquet
from tramline.sources.lake import (
    SERVICE_DATE_PARTITION_COLUMNS,
    Lake,
    read_route_performance,
)
from tramline.sources.messages import MessageSource
from tramline.sources.scratch import materialize

MART_SCHEMA = {
    "route_id": "string",
    "service_date": "date",
    "service_hour": "int",
    "total_observations": "bigint",
    **dict.fromkeys(MEASURES, "double"),
    "feed_id": "string",
    "snapshot_date": "date",
    **{detail: GTFS_TABLES["routes"][detail] for detail in ROUTE_DETAILS},
    "listed_trips": "bigint",
}


def run_lake(
    spark: SparkSession, lake: Lake, source: MessageSource, archive_root: str
) -> None:
    """Process pending messages and downloaded schedules concurrently, then publish the mart."""
    run_concurrently(
        spark,
        lambda: refresh_lake(spark, lake, source),
        lambda: ingest_feeds(spark, archive_root, lake.raw_schedules, lake.schedules),
    )
    publish_mart(spark, lake)


def publish_mart(spark: SparkSession, lake: Lake) -> None:
    """Overwrite the mart with one row per rollup row, enriched with curated route attributes and trip counts.

    If a route appears in several feeds or rows, the latest record is used, with ties broken by the greatest feed id
    and route attributes. Rows without a matching route are kept, with null route columns.
    """
    routes, trips = (
        read_curated(spark, lake.schedules, table) for table in ("routes", "trips")
    )
    order_columns = ["ingestion_date", "feed_id", *ROUTE_DETAILS]
    trip_counts = trips.groupBy("feed_id", "route_id").agg(
        count_distinct("trip_id").alias("listed_trips")
    )
    route_dim = (
        select_max_per_key(
            routes.where(has_values("route_id")), ["route_id"], order_columns
        )
        .join(trip_counts, ["feed_id", "route_id"], "left")
        .fillna({"listed_trips": 0})
        .withColumnRenamed("ingestion_date", "snapshot_date")
    )
    rollup = read_route_performance(spark, lake.route_performance)
    joined = rollup.join(materialize(route_dim, "routes"), "route_id", "left")
    mart = joined.select(
        *(col(name).cast(data_type) for name, data_type in MART_SCHEMA.items())
    )
    parquet.replace_table(mart, lake.mart, SERVICE_DATE_PARTITION_COLUMNS)


def read_mart(spark: SparkSession, lake: Lake) -> DataFrame:
    return parquet.read_table(spark, lake.mart, MART_SCHEMA)
