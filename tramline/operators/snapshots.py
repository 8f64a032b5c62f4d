"""Daily schedule snapshots. Each is a full copy of its feed, and days may be missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from tramline.functions.gtfs import parse_decimal, parse_integer
from tramline.functions.readings import has_valid_position, has_values
from tramline.operators.ranking import select_max_per_key
from tramline.schemas import SNAPSHOT_SCHEMA

ROUTE_DETAILS = ("agency_id", "route_short_name", "route_long_name", "route_type")
STOP_KEY = ("feed_id", "stop_id")


def build_snapshot_sequence(records: DataFrame) -> DataFrame:
    """List each feed's snapshots with the adjacent snapshot dates as ``previous_date`` and ``next_date``."""
    feed_window = Window.partitionBy("feed_id").orderBy("ingestion_date")
    adjacent_dates = {
        "previous_date": lag("ingestion_date").over(feed_window),
        "next_date": lead("ingestion_date").over(feed_window),
    }
    return records.select(*SNAPSHOT_SCHEMA).distinct().withColumns(adjacent_dates)


def get_latest_snapshots(records: DataFrame) -> DataFrame:
    return records.groupBy("feed_id").agg(
        F.max("ingestion_date").alias("ingestion_date")
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the records from each feed's latest snapshot."""
    return records.join(
        get_latest_snapshots(records), list(SNAPSHOT_SCHEMA), "left_semi"
    )


def deduplicate_snapshot_records(
    records: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one record per snapshot and non-null key, keeping the last line in the file for duplicate keys."""
    return select_max_per_key(
        records.where(has_values(key)), [*SNAPSHOT_SCHEMA, key], ["line_no", *columns]
    ).drop("line_no")


def get_current_stops(stops: DataFrame) -> DataFrame:
    """Return the stops in each feed's latest snapshot that have a valid position, parsed as ``lat`` and ``lon``."""
    latest_stops = deduplicate_snapshot_records(
        get_latest_records(stops), "stop_id", ["stop_name", "stop_lat", "stop_lon"]
    )
    position_cols = [
        parse_decimal(col(f"stop_{axis}")).alias(axis) for axis in ("lat", "lon")
    ]
    return latest_stops.select(*STOP_KEY, "stop_name", *position_cols).where(
        has_valid_position()
    )


def build_route_lookup(routes: DataFrame, by_date: bool = False) -> DataFrame:
    """Return each route's latest record across feeds, including withdrawn routes; one per day if ``by_date``."""
    keys = ["route_id", "ingestion_date"] if by_date else ["route_id"]
    order_cols = [
        column
        for column in ("ingestion_date", "feed_id", "line_no")
        if column not in keys
    ]
    latest_routes = select_max_per_key(
        routes.where(has_values("route_id")), keys, [*order_cols, *ROUTE_DETAILS]
    )
    return latest_routes.drop("line_no").withColumn(
        "route_type", parse_integer(col("route_type"))
    )
