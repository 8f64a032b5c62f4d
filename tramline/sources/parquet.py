"""Readers and writers for path-based Parquet tables."""

import re
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from tramline.schemas import Schema, to_ddl
from tramline.sources import storage

# Approximate input size limit per micro-batch, so a failure during a backlog reprocesses at most one batch.
MAX_BATCH_BYTES = 256 << 30
# By default, file streams silently skip new files with a modification time over a week old, e.g. after a copy.
MAX_FILE_AGE = "36500d"

# Spark's placeholder for null in partition directory names.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read with an explicit schema, so empty tables are readable and an hour such as ``07`` stays a string."""
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def stream_table(
    spark: SparkSession, path: str, schema: Schema, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a directory as a stream that picks up new files. A single file produces one micro-batch."""
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so turn the file name into a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.options(
        maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )
    return reader.schema(to_ddl(schema)).parquet(path)


def list_partition_values(
    spark: SparkSession, path: str, column: str
) -> set[str | None]:
    """List a table's top-level partition values as strings. The column must contain dates or numbers."""
    split_names = (name.partition("=") for name in storage.list_dir(spark, path))
    return {
        None if value == _DEFAULT_PARTITION else value
        for name, _, value in split_names
        if name == column
    }


def collect_partition_values(rows: DataFrame, column: str) -> set[str | None]:
    """Collect the distinct partition values in ``rows``, formatted as in :func:`list_partition_values`."""
    return {
        value
        for (value,) in rows.select(column)
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    }


def partition_filter(column: str, values: Collection[str | None]) -> Column:
    """Build a partition pruning predicate for ``values``, where None matches the null partition."""
    in_values = (
        col(column)
        .cast("string")
        .isin([value for value in values if value is not None])
    )
    return in_values | col(column).isNull() if None in values else in_values


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: Schema,
    column: str,
    values: Iterable[str | None],
) -> DataFrame:
    """Read the given partitions, skipping missing ones. Unlike a filter, this avoids listing all the table's files."""
    existing_values = list_partition_values(spark, path, column).intersection(values)
    if not existing_values:
        return create_empty_df(spark, schema)
    partition_dirs = [partition_path(path, column, value) for value in existing_values]
    return (
        spark.read.schema(to_ddl(schema))
        .option("basePath", path)
        .parquet(*partition_dirs)
        .select(*schema)
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def append_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    _partitioned_writer(rows, partition_by).mode("append").parquet(path)


def create_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Write a new table, failing if the path exists. See :func:`replace_table` for ``rebalance``."""
    writer = (
        _partitioned_writer(rows, partition_by)
        if rebalance
        else rows.write.partitionBy(*partition_by)
    )
    writer.mode("errorifexists").parquet(path)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Overwrite a table. Without ``rebalance`` there is no shuffle; each task writes a file per partition value."""
    writer = (
        _partitioned_writer(rows, partition_by)
        if rebalance
        else rows.write.partitionBy(*partition_by)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``rows``, leaving all other partitions untouched."""
    _partitioned_writer(rows, partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def truncate_partition(
    spark: SparkSession, path: str, schema: Schema, column: str, value: str | None
) -> None:
    """Overwrite one partition with an empty DataFrame, which :func:`replace_partitions` cannot do."""
    data_schema = {
        name: data_type for name, data_type in schema.items() if name != column
    }
    replace_table(
        create_empty_df(spark, data_schema), partition_path(path, column, value)
    )


def partition_path(path: str, column: str, value: str | None) -> str:
    return f"{path}/{column}={_DEFAULT_PARTITION if value is None else value}"


def _partitioned_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    if not partition_by:
        return rows.write
    # Rebalancing coalesces each small partition into one file and splits large partitions across tasks.
    return rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
