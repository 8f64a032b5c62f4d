"""Change history from full daily snapshots: route versions, trip changes and a cumulative stops table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, max_by, struct, when

from tramline.functions.gtfs import parse_typed_columns
from tramline.operators.snapshots import (
    ROUTE_DETAILS,
    STOP_KEY,
    deduplicate_snapshot_records,
    build_snapshot_sequence,
)
from tramline.schemas import GTFS_TABLES, SNAPSHOT_SCHEMA
from tramline.sources import versions
from tramline.sources.parquet import replace_table

ROUTE_VERSION_SCHEMA = {
    "feed_id": "string",
    "route_id": "string",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
    **dict.fromkeys(ROUTE_DETAILS, "string"),
}
KNOWN_STOP_SCHEMA = {
    "feed_id": "string",
    **GTFS_TABLES["stops"],
    "first_seen": "date",
    "last_seen": "date",
    "is_active": "boolean",
}

_STORED_STOP_SCHEMA = {**KNOWN_STOP_SCHEMA, "line_no": "bigint"}
_TRIP_DETAILS = ("route_id", "service_id", "direction_id")


def route_versions(routes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per run of consecutive feed snapshots in which a route is unchanged.

    ``valid_to`` is exclusive: the date of the first snapshot after the run, or null for the current version.
    """
    records = deduplicate_snapshot_records(routes, "route_id", ROUTE_DETAILS).join(
        build_snapshot_sequence(routes), list(SNAPSHOT_SCHEMA)
    )
    route_window = Window.partitionBy("feed_id", "route_id").orderBy("ingestion_date")
    details = struct(*ROUTE_DETAILS)
    in_previous_snapshot = lag("ingestion_date").over(route_window) == col(
        "previous_date"
    )
    is_unchanged = lag(details).over(route_window) == details
    return (
        records.withColumn(
            "opened",
            when(in_previous_snapshot & is_unchanged, None).otherwise(
                col("ingestion_date")
            ),
        )
        .withColumn("valid_from", F.max("opened").over(route_window))
        .groupBy("feed_id", "route_id", "valid_from", *ROUTE_DETAILS)
        .agg(max_by("next_date", "ingestion_date").alias("valid_to"))
        .withColumn("is_current", isnull("valid_to"))
        .select(*ROUTE_VERSION_SCHEMA)
    )


def publish_route_versions(routes: DataFrame, path: str) -> None:
    replace_table(route_versions(routes), path)


def detect_trip_changes(trips: DataFrame) -> DataFrame:
    """Return trips ADDED, REMOVED or CHANGED between a feed's consecutive snapshots, with old and new values."""
    records = deduplicate_snapshot_records(trips, "trip_id", _TRIP_DETAILS).join(
        build_snapshot_sequence(trips), list(SNAPSHOT_SCHEMA)
    )
    trip_window = Window.partitionBy("feed_id", "trip_id").orderBy("ingestion_date")
    details = struct(*_TRIP_DETAILS)
    in_previous_snapshot = lag("ingestion_date").over(trip_window) == col(
        "previous_date"
    )
    in_next_snapshot = lead("ingestion_date").over(trip_window) == col("next_date")
    trip_states = records.withColumns(
        {
            "before": when(in_previous_snapshot, lag(details).over(trip_window)),
            "now": details,
            "kept": when(in_next_snapshot | isnull("next_date"), details),
        }
    )
    # Compare each record with the previous snapshot to detect additions and changes, and the next for removals.
    comparisons = trip_states.selectExpr(
        "feed_id",
        "trip_id",
        """stack(
            2,
            ingestion_date, previous_date, before, now,
            next_date, ingestion_date, now, kept
        ) AS (ingestion_date, previous_date, old, new)""",
    )
    change_type = (
        when(isnull("old"), "ADDED").when(isnull("new"), "REMOVED").otherwise("CHANGED")
    )
    diff_fields = [
        (side, detail) for detail in _TRIP_DETAILS for side in ("old", "new")
    ]
    return comparisons.where(
        "previous_date IS NOT NULL AND old IS DISTINCT FROM new"
    ).select(
        *SNAPSHOT_SCHEMA,
        "trip_id",
        "previous_date",
        change_type.alias("change_type"),
        *(
            col(f"{side}.{detail}").alias(f"{side}_{detail}")
            for side, detail in diff_fields
        ),
    )


def upsert_stops(snapshots: DataFrame, path: str) -> None:
    """Upsert stop snapshots into the cumulative stops table and publish a new table version.

    Each stop takes the values of its latest record and is active if it appears in its feed's latest snapshot.
    The upsert is idempotent and accepts snapshots in any order.
    """
    existing = versions.read_latest(
        snapshots.sparkSession, path, _STORED_STOP_SCHEMA
    ).drop("is_active")
    seen_dates = dict.fromkeys(("first_seen", "last_seen"), col("ingestion_date"))
    incoming = snapshots.withColumns(
        {**parse_typed_columns(GTFS_TABLES["stops"]), **seen_dates}
    )
    latest_record = F.max(
        struct("last_seen", "line_no", "stop_name", "stop_lat", "stop_lon")
    )
    # Records with a null id are not stops, but keep one row per feed: they count toward its latest snapshot date.
    stops = (
        existing.unionByName(incoming.select(*existing.columns))
        .groupBy(*STOP_KEY)
        .agg(F.min("first_seen").alias("first_seen"), latest_record.alias("newest"))
        .select("*", "newest.*")
    )
    latest_dates = stops.groupBy("feed_id").agg(F.max("last_seen").alias("feed_seen"))
    merged = stops.join(latest_dates, "feed_id").withColumn(
        "is_active", col("last_seen") == col("feed_seen")
    )
    versions.publish(merged.select(*_STORED_STOP_SCHEMA), path)


def read_known_stops(spark: SparkSession, path: str) -> DataFrame:
    return versions.read_latest(spark, path, KNOWN_STOP_SCHEMA).where(
        "stop_id IS NOT NULL"
    )
