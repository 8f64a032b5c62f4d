"""Maintenance jobs for the telemetry tables: compaction, repair, restatement and reconciliation."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.measures import sum_columns
from tramline.functions.timekeys import DAY, UTC, epoch_second
from tramline.operators.gathering import apply_per_key
from tramline.operators.telemetry import roll_up, with_labels, with_service_keys
from tramline.schemas import (
    DELAY_FACTS_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_TELEMETRY_SCHEMA,
    Schema,
    to_ddl,
)
from tramline.session import repartition_evenly
from tramline.sources import parquet
from tramline.sources.lake import (
    ARRIVAL_PARTITION_COLUMNS,
    SERVICE_DATE_PARTITION_COLUMNS,
    Folders,
    read_delay_facts,
    read_reported_fields,
)
from tramline.sources.scratch import materialize, materialize_with_count

TARGET_FILE_BYTES = 128 << 20

# Maximum number of copies of a single fact that one task generates at a time.
_COPIES_PER_TASK = 100_000


class CompactionError(RuntimeError):
    """Raised when the row counts of the compacted output do not match the source."""


def compact_raw_telemetry(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    first_date: date = date.min,
    last_date: date = date.max,
    target_bytes: int = TARGET_FILE_BYTES,
    mode: str = "errorifexists",
) -> DataFrame:
    """Compact the raw telemetry in an ingest date range into a new directory and verify the row counts.

    The source is not modified, and files outside the range are not opened. A partition below ``target_bytes`` becomes
    one file, and a larger one is split evenly across files. Returns the output's ``row_count`` and ``delay_sum``
    and the file counts ``files_before`` and ``files_after`` for each partition.
    """
    available_dates = parquet.list_partition_values(spark, source_path, "ingest_date")
    dates = [
        day
        for day in available_dates
        if first_date <= date.fromisoformat(day) <= last_date
    ]
    schema = _infer_merged_schema(spark, source_path, dates)
    source = _read_with_file_metadata(spark, source_path, schema).where(
        parquet.partition_filter("ingest_date", dates)
    )
    source_stats = materialize(_compute_partition_stats(source), "partition-sizes")
    file_counts = source_stats.select(
        *ARRIVAL_PARTITION_COLUMNS, ceil(col("bytes") / target_bytes).alias("_files")
    )
    # Hashing file path and row index rather than content is deterministic on retry and also spreads duplicate rows.
    file_index = pmod(xxhash64("_file", "_row"), col("_files"))
    repartitioned = repartition_evenly(
        source.join(file_counts, list(ARRIVAL_PARTITION_COLUMNS)),
        *ARRIVAL_PARTITION_COLUMNS,
        file_index,
    )
    repartitioned.drop("_file", "_bytes", "_row", "_files").write.parquet(
        target_path, mode, ARRIVAL_PARTITION_COLUMNS
    )

    target_stats = _compute_partition_stats(
        _read_with_file_metadata(spark, target_path, schema)
    ).withColumnRenamed("files", "files_after")
    expected = source_stats.selectExpr(
        *ARRIVAL_PARTITION_COLUMNS,
        "files AS files_before",
        "row_count AS expected_rows",
    )
    is_mismatch = ~col("row_count").eqNullSafe(col("expected_rows"))
    report, mismatch_count = materialize_with_count(
        target_stats.join(expected, list(ARRIVAL_PARTITION_COLUMNS), "full"),
        "compaction",
        is_mismatch,
    )
    if mismatch_count:
        raise CompactionError(
            f"{mismatch_count} partitions of {target_path} differ in row count from {source_path}"
        )
    return report.select(
        *ARRIVAL_PARTITION_COLUMNS,
        "row_count",
        "delay_sum",
        "files_before",
        "files_after",
    )


def repair_delay_facts(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Apply :func:`drop_reappended_facts` to a fact table and write the result to a new directory."""
    repaired = drop_reappended_facts(read_delay_facts(spark, source_path))
    parquet.create_table(
        repaired, target_path, SERVICE_DATE_PARTITION_COLUMNS, rebalance=False
    )


def drop_reappended_facts(facts: DataFrame) -> DataFrame:
    """Remove the duplicates created by a job that re-appended the full history on every run.

    Plain deduplication would also drop observations that really occurred twice. The last run has the correct number
    of copies of each fact, and the k-th copy gets the ``ingestion_ts`` of the first run with at least k copies.
    """
    last_run = facts.agg(F.max("ingestion_ts")).scalar()
    new_copy_counts = apply_per_key(
        facts,
        ["service_date", "vehicle_id"],
        partial(_count_new_copies, last_run=last_run),
    )
    chunks = new_copy_counts.withColumn(
        "left", explode(sequence("copies", lit(1), lit(-_COPIES_PER_TASK)))
    )
    return (
        # A single shuffle clusters rows by date for the write and distributes the chunks of heavily duplicated facts.
        chunks.withColumn("lot", floor(col("left") / _COPIES_PER_TASK))
        .hint("rebalance", *SERVICE_DATE_PARTITION_COLUMNS, "lot")
        .withColumn(
            "copy", explode(sequence(lit(1), least("left", lit(_COPIES_PER_TASK))))
        )
        .select(*DELAY_FACTS_SCHEMA)
    )


def restate_route_performance(
    spark: SparkSession,
    raw_paths: Folders,
    rollup_path: str,
    first_date: date,
    last_date: date,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    time_zone: str = UTC,
) -> None:
    """Recompute the rollup for an inclusive range of service dates, deduplicating resent messages.

    The new rows are labeled ``restated``. They are built from raw telemetry because facts lack the position,
    which may be all that distinguishes two readings in the same second.
    """
    if last_date < first_date:
        raise ValueError(
            f"the range ends on {last_date}, before it starts on {first_date}"
        )
    # Filtering on the timestamp lets the scan skip files; a one-day margin covers every time zone.
    in_padded_range = col("timestamp").between(
        epoch_second(first_date) - DAY, epoch_second(last_date) + 2 * DAY
    )
    deduplicated = (
        read_reported_fields(spark, raw_paths)
        .where(in_padded_range)
        .dropDuplicates(list(MESSAGE_SCHEMA))
    )
    in_range = col("service_date").between(
        first_date.isoformat(), last_date.isoformat()
    )
    rollup = roll_up(
        with_service_keys(deduplicated, time_zone).where(in_range), rules=rules
    )
    parquet.replace_partitions(
        with_labels(rollup, {"restated": True}),
        rollup_path,
        SERVICE_DATE_PARTITION_COLUMNS,
    )


def reconcile(
    telemetry: DataFrame, facts: DataFrame, rollup: DataFrame, time_zone: str = UTC
) -> DataFrame:
    """Compare observation counts across layers per route and service date, and flag the first stale layer.

    The layers are unioned and aggregated rather than joined, which takes one shuffle and also matches null keys.
    """
    layers = (
        with_service_keys(telemetry, time_zone)
        .selectExpr(
            "route_id",
            "service_date",
            "1L AS raw_rows",
            "0L AS fact_rows",
            "0L AS rollup_observations",
        )
        .union(facts.selectExpr("route_id", "service_date", "0L", "1L", "0L"))
        .union(
            rollup.selectExpr(
                "route_id", "date(service_date)", "0L", "0L", "total_observations"
            )
        )
    )
    status = (
        when(col("raw_rows") != col("fact_rows"), "FACTS_STALE")
        .when(col("fact_rows") != col("rollup_observations"), "ROLLUP_STALE")
        .otherwise("OK")
    )
    counts = layers.groupBy("route_id", "service_date").agg(
        *sum_columns("raw_rows", "fact_rows", "rollup_observations")
    )
    return counts.withColumn("status", status)


def _count_new_copies(facts: DataFrame, last_run: Column) -> DataFrame:
    """Count the ``copies`` of each fact first seen in each run, capping their total at the last run's count."""
    key_columns = [column for column in DELAY_FACTS_SCHEMA if column != "ingestion_ts"]
    run_window = Window.partitionBy(*key_columns).orderBy("ingestion_ts")
    all_runs, earlier_runs = (
        run_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.unboundedFollowing, -1)
    )
    return (
        facts.groupBy(*DELAY_FACTS_SCHEMA)
        .count()
        .withColumn(
            "in_last_run",
            when(col("ingestion_ts") == last_run, col("count")).otherwise(0),
        )
        .withColumns(
            {
                "due": F.max("in_last_run").over(all_runs),
                "seen": F.max("count").over(earlier_runs),
            }
        )
        .selectExpr(
            *DELAY_FACTS_SCHEMA, "least(count, due) - coalesce(seen, 0) AS copies"
        )
        .where("copies > 0")
    )


def _infer_merged_schema(spark: SparkSession, path: str, dates: list[str]) -> Schema:
    """Merge the raw file schemas for the given dates, so that compaction keeps columns added by later ingests."""
    if not dates:
        return RAW_TELEMETRY_SCHEMA
    partition_paths = [
        parquet.partition_path(path, "ingest_date", day) for day in dates
    ]
    # Reading partitions directly bypasses the commit log and exposes partial files from uncommitted batches.
    merged = spark.read.options(
        mergeSchema=True, ignoreCorruptFiles=True, recursiveFileLookup=True
    ).parquet(*partition_paths)
    return dict(merged.dtypes) | dict.fromkeys(ARRIVAL_PARTITION_COLUMNS, "string")


def _read_with_file_metadata(
    spark: SparkSession, path: str, schema: Schema
) -> DataFrame:
    metadata_exprs = (
        "_metadata.file_path AS _file",
        "_metadata.file_size AS _bytes",
        "_metadata.row_index AS _row",
    )
    return (
        spark.read.schema(to_ddl(schema)).parquet(path).selectExpr("*", *metadata_exprs)
    )


def _compute_partition_stats(df: DataFrame) -> DataFrame:
    file_stats = df.groupBy(
        *ARRIVAL_PARTITION_COLUMNS, "_file", col("_bytes").alias("bytes")
    ).agg(count("*").alias("row_count"), F.sum("delay_seconds").alias("delay_sum"))
    return file_stats.groupBy(*ARRIVAL_PARTITION_COLUMNS).agg(
        count("*").alias("files"), *sum_columns("bytes", "row_count", "delay_sum")
    )
