"""Versioned storage for tables that are rebuilt from their own contents.

Overwriting such a table in place would lose the input if the run failed. Instead, each run writes a new
``version=<n>`` directory, and readers use the highest version that has a completion marker.
"""

from pyspark.sql import DataFrame, SparkSession

from tramline.schemas import Schema
from tramline.sources import parquet, storage


def publish(rows: DataFrame, path: str) -> str:
    """Write the next version and return its directory."""
    version_dir = (
        f"{path}/version={max(_list_versions(rows.sparkSession, path), default=0) + 1}"
    )
    parquet.create_table(rows, version_dir)
    storage.touch(rows.sparkSession, f"{version_dir}/_complete")
    return version_dir


def read_latest(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the latest complete version, or return an empty DataFrame if there is none."""
    for version in sorted(_list_versions(spark, path), reverse=True):
        version_dir = f"{path}/version={version}"
        if storage.exists(spark, f"{version_dir}/_complete"):
            return parquet.read_table(spark, version_dir, schema)
    return parquet.create_empty_df(spark, schema)


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return [
        int(value) for value in parquet.list_partition_values(spark, path, "version")
    ]
