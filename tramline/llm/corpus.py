"""Helpers for loading document tables and filtering them by keys computed on narrow projections."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tramline.sources.dataset import table_path

# Broadcast join size limit for all operators in this package.
BROADCAST_BYTES = 64 << 20
ROW_KEY_BYTES = 64


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def row_key(*content: str) -> Column:
    """Build a key that identifies a document even if its id is null or duplicated. Keys sort by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id"),
        xxhash64(*content, *map(isnull, content)).alias("content"),
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def broadcast_if_small(df: DataFrame, row_count: int, row_bytes: int) -> DataFrame:
    """Broadcast ``df`` if it fits the size limit. Otherwise the join shuffles and Spark splits skewed partitions."""
    return broadcast(df) if row_count * row_bytes <= BROADCAST_BYTES else df


def semi_join_keys(
    docs: DataFrame, key: Column, keys: DataFrame, key_count: int
) -> DataFrame:
    """Return the documents, unchanged, whose ``key`` is in ``keys``, a single-column DataFrame of ``key_count`` rows."""
    return _join_on_keys(docs, key, keys, key_count, "left_semi")


def anti_join_keys(
    docs: DataFrame, key: Column, keys: DataFrame, key_count: int
) -> DataFrame:
    """Return the documents whose ``key`` is not in ``keys``, the complement of :func:`semi_join_keys`."""
    return _join_on_keys(docs, key, keys, key_count, "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _join_on_keys(
    docs: DataFrame, key: Column, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    key_name = unique_column_name(docs, "key")
    return docs.join(
        broadcast_if_small(keys.toDF(key_name), key_count, ROW_KEY_BYTES),
        key == col(key_name),
        how,
    )
