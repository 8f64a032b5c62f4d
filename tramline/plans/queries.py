"""Query wrappers for the lake jobs: each reads a data directory, writes to a scratch lake and returns the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sort_array

from tramline.operators.telemetry import encode_messages, with_message_fields
from tramline.plans.schedules import land_archives
from tramline.plans.telemetry import (
    build_delay_facts,
    build_route_performance,
    refresh_lake,
)
from tramline.schemas import GTFS_FILES
from tramline.session import shuffled
from tramline.sources.archives import list_members
from tramline.sources.dataset import load, load_telemetry, message_source, table_path
from tramline.sources.feed_files import FILE_KEY, FeedFiles
from tramline.sources.lake import Lake, read_delay_facts, read_route_performance


def delay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return one classified delay fact per observation."""
    lake = Lake.scratch(spark)
    build_delay_facts(spark, table_path(data_dir, "raw_telemetry"), lake.delay_facts)
    return read_delay_facts(spark, lake.delay_facts)


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly punctuality, delay, speed and occupancy per route, aggregated from stored facts."""
    lake = Lake.scratch(spark)
    build_delay_facts(spark, table_path(data_dir, "raw_telemetry"), lake.delay_facts)
    build_route_performance(spark, lake.delay_facts, lake.route_performance)
    return read_route_performance(spark, lake.route_performance)


def messages_to_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the telemetry pipeline over pending messages and historical telemetry, and return the rollup."""
    lake = Lake.scratch(spark, history=table_path(data_dir, "raw_telemetry"))
    refresh_lake(spark, lake, message_source(data_dir))
    return read_route_performance(spark, lake.route_performance)


def encode_telemetry_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored telemetry as JSON messages and return each payload with its round-tripped fields."""
    return with_message_fields(
        encode_messages(load_telemetry(spark, data_dir)), non_finite=True
    )


def unpack_feed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive member with its size, its checksum and whether it is a GTFS file that the lake ingests."""
    members = list_members(load(spark, data_dir, "feed_archives")).where(
        "member IS NOT NULL OR NOT readable"
    )
    return members.withColumn(
        "wanted", col("member").isin(*GTFS_FILES).eqNullSafe(True)
    )


def land_gtfs_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all archives and return the source archive, column names and record count of each landed file."""
    raw_root = Lake.scratch(spark).raw_schedules
    landed_files = land_archives(
        load(spark, data_dir, "feed_archives"), raw_root
    ).where("landed")
    file_profiles = (
        FeedFiles.in_folder(spark, raw_root)
        .profiles()
        .groupBy(*FILE_KEY, array_join(sort_array("header"), ",").alias("column_names"))
        .agg(F.sum("record_count").alias("record_count"))
    )
    return landed_files.select(*FILE_KEY, "archive_id").join(
        shuffled(file_profiles), list(FILE_KEY)
    )
