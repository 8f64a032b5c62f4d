"""Load the lake's input tables from a data directory. Each is a file or directory named ``<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tramline.schemas import (
    ENVELOPE_SCHEMA,
    GTFS_TABLES,
    MESSAGE_SCHEMA,
    SNAPSHOT_SCHEMA,
    Schema,
    to_ddl,
)
from tramline.sources.messages import EARLIEST, MessageFolder

TABLES: Mapping[str, Schema] = {
    # Ingested telemetry, and messages awaiting ingestion.
    "raw_telemetry": {**MESSAGE_SCHEMA, "ingest_time": "timestamp"},
    "telemetry_messages": ENVELOPE_SCHEMA,
    # The records of every schedule snapshot as raw strings, with their source line numbers.
    **{
        f"feed_{table}": {
            **SNAPSHOT_SCHEMA,
            "line_no": "bigint",
            **dict.fromkeys(columns, "string"),
        }
        for table, columns in GTFS_TABLES.items()
    },
    "feed_stop_times": {
        **SNAPSHOT_SCHEMA,
        "line_no": "bigint",
        **dict.fromkeys(
            ("trip_id", "stop_id", "stop_sequence", "departure_time"), "string"
        ),
    },
    # The IANA time zone of each feed's timetable.
    "feed_time_zones": {"feed_id": "string", "time_zone": "string"},
    # Whole CSV files, and the zip archives in which publishers deliver them.
    "feed_files": {
        "file_path": "string",
        **SNAPSHOT_SCHEMA,
        "file_name": "string",
        "content": "string",
    },
    "feed_archives": {"archive_id": "bigint", **SNAPSHOT_SCHEMA, "content": "binary"},
}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(to_ddl(TABLES[table])).parquet(table_path(data_dir, table))


def load_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_telemetry")


def message_source(data_dir: str) -> MessageFolder:
    """Return a streaming source for the directory's messages, starting from the earliest."""
    return MessageFolder(table_path(data_dir, "telemetry_messages"), EARLIEST)
