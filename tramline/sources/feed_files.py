"""Read GTFS CSV files across feeds and dates, parsing each with its own header.

Spark's CSV reader applies one header to all files in a scan, and silently swaps values where their column
order differs. This module scans the lines of all files at once and joins them to a small table of headers. No
file has to fit into one task, and the number of Spark jobs does not grow with the number of files.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    row_number,
    size,
    split,
    substr,
    transform,
    xxhash64,
)

from tramline.functions.gtfs import field_value, parse_header, split_record
from tramline.schemas import GTFS_FILES, SNAPSHOT_SCHEMA
from tramline.session import coalesce_scan, listing_in_few_tasks, shuffled
from tramline.sources.headers import (
    NON_BLANK_PATTERN,
    read_first_lines,
    discover_first_lines,
)
from tramline.sources.parquet import collect_partition_values, partition_filter
from tramline.sources.scratch import materialize
from tramline.sources.snapshot_paths import feed_root, parse_path_keys, snapshot_root

FILE_KEY = (*SNAPSHOT_SCHEMA, "file_name")

# Matches an optional byte-order mark and any blank lines, then captures the header.
_HEADER_PATTERN = r"\A\uFEFF?(?:[\x00-\x20]*(?:[\r\n]|\z))?([^\r\n]*)"
# Characters that Spark's readers interpret as glob syntax in a path.
_GLOB_CHARS_PATTERN = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class FeedFiles:
    """A set of CSV files with one record per non-blank line.

    Both DataFrames have ``file_path``, ``feed_id``, ``ingestion_date`` and ``file_name``. ``headers`` has
    one row per file, with its column names in ``header`` (null for an empty file). ``lines`` has one row per
    record, with its text in ``line`` and the offset of its file block in ``block``.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str | list[str], only: Column | None = None
    ) -> "FeedFiles":
        """Read the schedule files under dated snapshot directories, optionally filtering their keys with ``only``.

        The keys are parsed from the path, so excluded files are not opened.
        """
        filter_files = partial(_filter_schedule_files, only=only)
        with listing_in_few_tasks(spark):
            # With no field delimiter or quoting, the CSV reader only drops each file's header and blank lines.
            records = spark.read.csv(
                root,
                "value string",
                sep="\n",
                quote="",
                header=True,
                recursiveFileLookup=True,
            )
        lines = records.selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS block",
            "value AS line",
        )
        first_lines = read_first_lines(spark, root, _input_files(records), filter_files)
        return cls(_materialize_headers(first_lines), filter_files(lines))

    @classmethod
    def in_table(cls, files: DataFrame) -> "FeedFiles":
        """Read files from a table that stores each file's full text in ``content``."""
        header = nullif(regexp_extract("content", _HEADER_PATTERN, 1), lit(""))
        body = substr(
            "content", length(regexp_extract("content", _HEADER_PATTERN, 0)) + 1
        )
        lines = files.select(
            "file_path", *FILE_KEY, explode(split(body, r"[\r\n]+")).alias("line")
        )
        return cls(
            files.select("file_path", *FILE_KEY, parse_header(header).alias("header")),
            lines.where(col("line").rlike(NON_BLANK_PATTERN)).withColumn(
                "block", lit(0)
            ),
        )

    def where(self, condition: Column) -> "FeedFiles":
        """Filter files by a condition on their key columns."""
        return FeedFiles(self.headers.where(condition), self.lines.where(condition))

    def of_snapshots(self, snapshots: DataFrame) -> "FeedFiles":
        """Return the files of the given snapshots.

        Scans prune other files using a filter with one hash per snapshot. If hashes collide, the join with
        ``headers`` still drops the unwanted lines. Every task receives all hashes, so the task count must not grow
        with the number of snapshots.
        """
        headers = self.headers.join(snapshots, list(SNAPSHOT_SCHEMA), "left_semi")
        snapshot_hash = xxhash64(feed_root(col("file_path")), "ingestion_date")
        hash_literals = ", ".join(
            f"{value}L"
            for (value,) in headers.select(snapshot_hash).distinct().collect()
        )
        # Passing the list as a SQL string takes one JVM call instead of one per value.
        hash_predicate = f"_digest IN ({hash_literals})" if hash_literals else "false"
        lines = (
            self.lines.withColumn("_digest", snapshot_hash)
            .where(hash_predicate)
            .drop("_digest")
        )
        return FeedFiles(headers, coalesce_scan(lines))

    def records(
        self, file_name: str, columns: Sequence[str], numbered: bool = False
    ) -> DataFrame:
        """Return ``columns`` as raw strings from every ``file_name`` file that has them all, in any order or case.

        ``numbered`` adds each record's ``line_no`` among the non-blank lines, at the cost of a shuffle.
        """
        files = self.where(col("file_name") == file_name)
        required = lit(list(columns))
        column_indices = transform(
            required,
            lambda name: (array_position(_lower_case_header(), name) - 1).cast("int"),
        )
        valid_headers = files.headers.where(
            size(missing_columns(required)) == 0
        ).withColumn("places", column_indices)

        lines, line_no_columns = (
            (_with_line_numbers(files.lines), ["line_no"])
            if numbered
            else (files.lines, [])
        )
        field_exprs = [
            f"get(fields, places[{index}]) AS `{name}`"
            for index, name in enumerate(columns)
        ]
        return (
            lines.drop(*FILE_KEY)
            .join(valid_headers, "file_path")
            .withColumn("fields", split_record(col("line")))
            .selectExpr(*SNAPSHOT_SCHEMA, *line_no_columns, *field_exprs)
            .withColumns({name: field_value(col(name)) for name in columns})
        )

    def lacking(self, file_name: str, columns: Sequence[str]) -> DataFrame:
        """Return the files that :meth:`records` skips, each with an array of its ``missing_columns``."""
        return (
            self.headers.where(col("file_name") == file_name)
            .select(
                "file_path",
                *FILE_KEY,
                missing_columns(lit(list(columns))).alias("missing_columns"),
            )
            .where("size(missing_columns) > 0")
        )

    def profiles(self) -> DataFrame:
        """Return ``headers`` with each file's ``record_count`` and ``ragged_count`` (field count mismatches)."""
        field_counts = self.lines.groupBy(
            "file_path", size(split_record(col("line"))).alias("width")
        ).count()
        return (
            self.headers.join(shuffled(field_counts), "file_path", "left")
            .groupBy("file_path", *FILE_KEY, "header")
            .agg(
                expr("coalesce(sum(count), 0) AS record_count"),
                expr("sum(if(width != size(header), count, 0)) AS ragged_count"),
            )
        )


@dataclass(frozen=True)
class FeedIndex:
    """The ``headers`` of a directory's files, as in :class:`FeedFiles`, without a scan that lists every file."""

    headers: DataFrame

    def of_snapshots(self, snapshots: DataFrame) -> FeedFiles:
        """Return the files of the given snapshots, listing only their directories."""
        selected_headers = self.headers.join(
            snapshots, list(SNAPSHOT_SCHEMA), "left_semi"
        )
        uris = (
            selected_headers.select(snapshot_root(col("file_path")))
            .distinct()
            .collect()
        )
        files = FeedFiles.in_folder(
            selected_headers.sparkSession,
            [_GLOB_CHARS_PATTERN.sub(r"\\\g<0>", unquote(uri)) for (uri,) in uris],
        )
        return FeedFiles(
            files.headers.join(snapshots, list(SNAPSHOT_SCHEMA), "left_semi"),
            coalesce_scan(files.lines),
        )


def index_folder(
    spark: SparkSession, root: str, only: Column | None = None
) -> FeedIndex | FeedFiles:
    """Like :meth:`FeedFiles.in_folder`, for jobs that check every header and then read only a few snapshots.

    A scan keeps its full file listing on the driver. If Arrow can access the filesystem, executor tasks list
    the directory instead.
    """
    first_lines = discover_first_lines(
        spark, root, partial(_filter_schedule_files, only=only)
    )
    return (
        FeedFiles.in_folder(spark, root, only)
        if first_lines is None
        else FeedIndex(_materialize_headers(first_lines))
    )


def snapshot_date_filter(snapshots: DataFrame) -> Column:
    """Build a partition filter that prunes files to the given snapshots' ingestion dates."""
    return partition_filter(
        "ingestion_date", collect_partition_values(snapshots, "ingestion_date")
    )


def missing_columns(required: Column) -> Column:
    """Return the required lower-case column names that are missing from a row's ``header``."""
    return coalesce(array_except(required, _lower_case_header()), required)


def _filter_schedule_files(rows: DataFrame, only: Column | None) -> DataFrame:
    """Add the key columns parsed from the file path and keep only rows from schedule files."""
    is_schedule_file = (
        col("file_name").isin(*GTFS_FILES) & col("ingestion_date").isNotNull()
    )
    return rows.withColumns(parse_path_keys(col("file_path"))).where(
        is_schedule_file if only is None else is_schedule_file & only
    )


def _materialize_headers(first_lines: DataFrame) -> DataFrame:
    return materialize(
        first_lines.withColumn("header", parse_header(col("line"))).drop("line"),
        "headers",
    )


def _input_files(scan: DataFrame) -> list[str]:
    """Return ``scan.inputFiles()`` in one JVM call instead of two per file. Newlines in URIs are already escaped."""
    listing = scan.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", scan._jdf.inputFiles()
    )
    return listing.split("\n") if listing else []


def _lower_case_header() -> Column:
    return expr("transform(header, name -> lower(name))")


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``: the row number within each block, offset by the header and the lines in preceding blocks."""
    block_key = ["file_path", "block"]
    running_count = F.sum("count").over(
        Window.partitionBy(*FILE_KEY).orderBy(*block_key)
    )
    offsets = (
        lines.groupBy(*FILE_KEY, *block_key)
        .count()
        .select(*block_key, (running_count - col("count") + 1).alias("offset"))
    )
    return (
        lines.withColumn("place", monotonically_increasing_id())
        .withColumn(
            "in_block",
            row_number().over(Window.partitionBy(*block_key).orderBy("place")),
        )
        .join(offsets, block_key)
        .withColumn("line_no", col("offset") + col("in_block"))
    )
