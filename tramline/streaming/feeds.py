"""Streaming job that tracks the status of incoming GTFS feed archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tramline.functions.measures import sum_columns
from tramline.schemas import GTFS_FILES
from tramline.sources.archives import get_archive_key_schema, list_members
from tramline.streaming.runner import DEFAULT_INTERVAL, for_each_batch, start
from tramline.streaming.tables import LiveTable, union_with_stored

FEED_STATUS_SCHEMA = {
    "feed_id": "string",
    "archives": "bigint",
    "unreadable": "bigint",
    "incomplete": "bigint",
    "latest_date": "date",
    "usable_date": "date",
    "usable_archive_id": "bigint",
    "is_stale": "boolean",
}


def feed_status_table(path: str) -> LiveTable:
    return LiveTable(path, {**FEED_STATUS_SCHEMA, "bucket": "bigint"}, "bucket")


def start_feed_status_stream(
    archives: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    buckets: int = 4,
) -> StreamingQuery:
    """Track each feed's latest usable archive and its counts of unreadable and incomplete archives.

    An archive is usable if it is a readable zip with all four schedule files. The table is hash-partitioned
    by feed, and ``buckets`` must not change for the lifetime of the table.
    """
    table = feed_status_table(path)

    def process_batch(members: DataFrame, batch_id: int) -> None:
        bucket = pmod(xxhash64("feed_id"), buckets)
        new_statuses = _to_download_statuses(members).withColumn("bucket", bucket)
        affected_partitions = table.partitions_of(members.withColumn("bucket", bucket))
        table.update(
            members.sparkSession,
            affected_partitions,
            batch_id,
            lambda stored: _aggregate_by_feed(union_with_stored(new_statuses, stored)),
        )

    return start(
        for_each_batch(list_members(archives, only=GTFS_FILES), process_batch),
        checkpoint,
        interval,
    )


def _to_download_statuses(members: DataFrame) -> DataFrame:
    is_usable = (count("member") == len(GTFS_FILES)).alias("usable")
    downloads = members.groupBy(*get_archive_key_schema(members), "readable").agg(
        is_usable
    )
    return downloads.selectExpr(
        "feed_id",
        "1 AS archives",
        "int(NOT readable) AS unreadable",
        "int(readable AND NOT usable) AS incomplete",
        "ingestion_date AS latest_date",
        "if(usable, ingestion_date, NULL) AS usable_date",
        "if(usable, archive_id, NULL) AS usable_archive_id",
    )


def _aggregate_by_feed(statuses: DataFrame) -> DataFrame:
    aggregated = statuses.groupBy("feed_id", "bucket").agg(
        *sum_columns("archives", "unreadable", "incomplete"),
        F.max("latest_date").alias("latest_date"),
        F.max(struct("usable_date", "usable_archive_id")).alias("usable"),
    )
    return aggregated.selectExpr(
        "*", "usable.*", "usable.usable_date IS DISTINCT FROM latest_date AS is_stale"
    )
