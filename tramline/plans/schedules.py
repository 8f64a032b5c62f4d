"""The schedule pipeline: extract downloaded archives into dated raw directories, then curate the four GTFS tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    every,
    explode_outer,
    lit,
    row_number,
    struct,
    when,
)

from tramline.functions.gtfs import parse_typed_columns
from tramline.quality.findings import store_findings
from tramline.quality.schedules import check_snapshots
from tramline.schemas import GTFS_FILES, GTFS_TABLES, SNAPSHOT_SCHEMA
from tramline.session import coalesce_scan, run_concurrently
from tramline.sources import parquet, versions
from tramline.sources.archives import (
    PART_BYTES,
    get_archive_key_schema,
    csv_parts,
    read_archives,
)
from tramline.sources.feed_files import (
    FILE_KEY,
    FeedFiles,
    index_folder,
    snapshot_date_filter,
)
from tramline.sources.landing import write_feed_files
from tramline.sources.scratch import materialize

SNAPSHOT_PARTITION_COLUMNS = ("ingestion_date",)
# Per-run findings tables, under the raw root (hidden from scans by the underscore) and the curated root respectively.
UNREADABLE_ARCHIVES = "_unreadable_archives"
INCOMPLETE_SNAPSHOTS = "incomplete_snapshots"


def land_archives(
    archives: DataFrame, raw_root: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Extract the four schedule files of each archive into dated raw directories, as CSV with headers.

    If a feed has several downloads on one day, each file comes from the latest that contains it, so pass all of
    them. Only those files are overwritten. Returns one row per schedule file, or per archive without any,
    indicating whether the archive was ``readable`` and whether this copy ``landed``. Unreadable archives are
    also recorded in ``UNREADABLE_ARCHIVES``.
    """
    archive_key = list(get_archive_key_schema(archives))
    parts = materialize(
        csv_parts(archives, GTFS_FILES, part_bytes), "parts", large_rows=True
    )
    # The per-archive aggregation and the window that selects the day's latest download share one shuffle.
    by_archive = (
        parts.drop("content").repartition(*SNAPSHOT_SCHEMA).groupBy(*archive_key)
    )
    manifests = by_archive.agg(
        every("readable").alias("readable"), collect_set("file_name").alias("names")
    )
    latest_archive = F.max(when(col("readable"), struct(*archive_key))).over(
        Window.partitionBy(*FILE_KEY)
    )
    members = manifests.select(
        *archive_key, "readable", explode_outer("names").alias("file_name")
    )
    is_landed = col("file_name").isNotNull() & latest_archive.eqNullSafe(
        struct(*archive_key)
    )
    members = materialize(members.withColumn("landed", is_landed), "members")

    unreadable = members.where("NOT readable").select(*archive_key).distinct()
    write_report = partial(
        store_findings,
        unreadable,
        f"{raw_root}/{UNREADABLE_ARCHIVES}",
        "unreadable archives",
    )
    # Few files are excluded, so Spark can broadcast them in the anti join and avoid shuffling the parts.
    selected_parts = parts.where("file_name IS NOT NULL").join(
        members.where("NOT landed"), [*archive_key, "file_name"], "left_anti"
    )
    unreadable, _ = run_concurrently(
        archives.sparkSession,
        write_report,
        partial(write_feed_files, selected_parts, raw_root),
    )
    return members.where("readable").union(
        unreadable.selectExpr("*", "false", "NULL", "false")
    )


def curate_schedules(
    spark: SparkSession,
    raw_root: str,
    curated_root: str,
    up_to: date = date.max,
    new_since: date | None = None,
    typed: bool = True,
) -> DataFrame:
    """Overwrite the curated tables with each feed's latest complete snapshot on or before ``up_to``.

    All headers are validated before anything is written, so a feed's four tables always come from one
    snapshot, and a bad download leaves the feed on its last valid one. If nothing dated before
    ``new_since`` has landed since the last run, pass it to avoid rescanning the full history. If ``typed``
    is false, numbers and flags remain strings. Returns the files that make a snapshot incomplete, which are also
    recorded in ``INCOMPLETE_SNAPSHOTS``.
    """
    selection_path = f"{curated_root}/snapshots"
    ingestion_date = col("ingestion_date")
    date_filter = ingestion_date <= up_to.isoformat()
    previous_snapshots = versions.read_latest(spark, selection_path, SNAPSHOT_SCHEMA)
    if new_since is not None and not previous_snapshots.isEmpty():
        date_filter &= (ingestion_date >= new_since.isoformat()) | snapshot_date_filter(
            previous_snapshots
        )

    files = index_folder(spark, raw_root, date_filter)
    is_top_ranked = (
        row_number().over(
            Window.partitionBy("feed_id").orderBy(
                desc("snapshot_complete"), ingestion_date.desc()
            )
        )
        == 1
    )
    checks = materialize(
        check_snapshots(files.headers).withColumn("best", is_top_ranked),
        "snapshot-checks",
    )
    selected_snapshots = checks.where("best AND snapshot_complete").select(
        *SNAPSHOT_SCHEMA
    )
    if new_since is not None and _has_snapshot_regressed(
        selected_snapshots, previous_snapshots
    ):
        return curate_schedules(spark, raw_root, curated_root, up_to, typed=typed)

    failed_checks = checks.where("status != 'OK'").drop("snapshot_complete", "best")
    write_report = partial(
        store_findings,
        failed_checks,
        f"{curated_root}/{INCOMPLETE_SNAPSHOTS}",
        "faults of snapshots",
    )
    selected_files = files.of_snapshots(selected_snapshots)
    write_tasks = [
        partial(_curate_table, selected_files, table, curated_root, typed)
        for table in GTFS_TABLES
    ]
    return run_concurrently(
        spark,
        write_report,
        *write_tasks,
        partial(versions.publish, selected_snapshots, selection_path),
    )[0]


def ingest_feeds(
    spark: SparkSession,
    archive_root: str,
    raw_root: str,
    curated_root: str,
    since: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Land all archives, or only those dated on or after ``since``, and update the curated tables.

    Returns the reports of :func:`land_archives` and :func:`curate_schedules`.
    """
    archives = read_archives(spark, archive_root)
    if since is not None:
        archives = archives.where(col("ingestion_date") >= since.isoformat())
    archives = coalesce_scan(archives)
    return land_archives(archives, raw_root), curate_schedules(
        spark, raw_root, curated_root, new_since=since
    )


def scan_snapshots(
    spark: SparkSession, raw_root: str, file_name: str, report_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return a schedule file's untyped records across all snapshots, and the files skipped for ``missing_columns``.

    The skipped files, including empty ones, are also recorded in ``report_path``.
    """
    files = FeedFiles.in_folder(spark, raw_root, col("file_name") == file_name)
    columns = list(GTFS_FILES[file_name])
    skipped = store_findings(
        files.lacking(file_name, columns), report_path, "files that lack columns"
    )
    return files.records(file_name, columns), skipped


def read_snapshot_history(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """Read a table's numbered, untyped records from all landed snapshots, as input for the schedule reports."""
    file_name = f"{table}.txt"
    files = FeedFiles.in_folder(spark, raw_root, col("file_name") == file_name)
    return files.records(file_name, list(GTFS_TABLES[table]), numbered=True)


def to_curated(records: DataFrame, table: str, typed: bool = True) -> DataFrame:
    """Convert untyped records to a curated table's schema. Values that cannot be parsed become null."""
    schema = _curated_schema(table, typed)
    return records.select(*schema).withColumns(
        parse_typed_columns({name: schema[name] for name in GTFS_TABLES[table]})
    )


def write_curated(df: DataFrame, curated_root: str, table: str) -> None:
    """Overwrite one curated table. Only the calendar is partitioned, by snapshot date."""
    parquet.replace_table(
        df,
        f"{curated_root}/{table}",
        SNAPSHOT_PARTITION_COLUMNS if table == "calendar" else (),
    )


def read_curated(
    spark: SparkSession, curated_root: str, table: str, typed: bool = True
) -> DataFrame:
    return parquet.read_table(
        spark, f"{curated_root}/{table}", _curated_schema(table, typed)
    )


def read_all_curated(spark: SparkSession, curated_root: str) -> DataFrame:
    """Union the four curated tables with a ``table_name`` column, filling missing columns with nulls."""
    tables = (
        read_curated(spark, curated_root, table).select(
            lit(table).alias("table_name"), *SNAPSHOT_SCHEMA, *columns
        )
        for table, columns in GTFS_TABLES.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def load_calendar_history(records: DataFrame, history_root: str) -> None:
    """Load calendar snapshots into a history table that can be read with :func:`read_curated`.

    Overwrites the date partitions present in ``records``, for all feeds, and leaves other dates unchanged.
    """
    parquet.replace_partitions(
        to_curated(records, "calendar"),
        f"{history_root}/calendar",
        SNAPSHOT_PARTITION_COLUMNS,
    )


def _has_snapshot_regressed(choices: DataFrame, previous_snapshots: DataFrame) -> bool:
    """Return whether a feed's selected snapshot is missing or older than before, e.g. after a bad re-download.

    If so, earlier snapshots must be considered again.
    """
    joined = previous_snapshots.toDF("feed_id", "last_date").join(
        choices, "feed_id", "left"
    )
    return not joined.where(
        "ingestion_date IS NULL OR ingestion_date < last_date"
    ).isEmpty()


def _curate_table(files: FeedFiles, table: str, curated_root: str, typed: bool) -> None:
    records = files.records(f"{table}.txt", list(GTFS_TABLES[table]))
    write_curated(to_curated(records, table, typed), curated_root, table)


def _curated_schema(table: str, typed: bool) -> dict[str, str]:
    columns = {
        name: dtype if typed or dtype == "date" else "string"
        for name, dtype in GTFS_TABLES[table].items()
    }
    return {"feed_id": "string", **columns, "ingestion_date": "date"}
