"""Parquet tables with exactly-once micro-batch writes.

After a failure, Spark retries the last micro-batch with the same rows and batch ID. Every write method here
is idempotent: a retry produces the same table regardless of where the first attempt failed.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tramline.schemas import Schema
from tramline.sources import parquet, storage

Partitions = Collection[str | None]


@dataclass(frozen=True)
class LiveTable:
    """A table partitioned by one low-cardinality column: a calendar period or one of a fixed number of buckets.

    ``retracts`` indicates that later messages can retract rows, which may leave a partition empty.
    """

    path: str
    schema: Schema
    partition: str
    retracts: bool = False

    def read(
        self, spark: SparkSession, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions. The result is empty before the first write."""
        if partitions is not None:
            return parquet.read_partitions(
                spark, self.path, self.schema, self.partition, partitions
            )
        if not storage.exists(spark, self.path):
            return parquet.create_empty_df(spark, self.schema)
        return parquet.read_table(spark, self.path, self.schema)

    def stored_partitions(self, spark: SparkSession) -> set[str | None]:
        return parquet.list_partition_values(spark, self.path, self.partition)

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        return parquet.collect_partition_values(df, self.partition)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows in per-batch subpartitions, which a retry overwrites.

        Include ``batch_id`` in the schema to read it back.
        """
        output_df = df.withColumn("batch_id", lit(batch_id)).select(
            *{**self.schema, "batch_id": "bigint"}
        )
        parquet.replace_partitions(output_df, self.path, [self.partition, "batch_id"])

    def replace(self, df: DataFrame, partitions: Partitions) -> None:
        """Overwrite the partitions present in ``df``. With ``retracts``, truncate the rest of ``partitions``."""
        spark = df.sparkSession
        existing_partitions = self.stored_partitions(spark).intersection(partitions)
        parquet.replace_partitions(df.select(*self.schema), self.path, [self.partition])
        if self.retracts and existing_partitions:
            for value in existing_partitions - self.partitions_of(df):
                parquet.truncate_partition(
                    spark, self.path, self.schema, self.partition, value
                )

    def update(
        self,
        spark: SparkSession,
        partitions: Partitions,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with the result of applying ``merge`` to their stored rows.

        The merge reads from a snapshot of the stored rows taken beforehand. A retry reuses its batch's
        snapshot, so it neither double-counts rows nor loses a partition that the first attempt had
        partially overwritten.
        """
        if not partitions:
            return
        snapshot_path = f"{self.path}/_before/rows"
        marker = f"{snapshot_path}/_batch_{batch_id}"
        if not storage.exists(spark, marker):
            parquet.replace_table(self.read(spark, partitions), snapshot_path)
            storage.touch(spark, marker)
        self.replace(
            merge(parquet.read_table(spark, snapshot_path, self.schema)), partitions
        )


def union_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Union incoming and stored rows, keeping only the columns of ``incoming``."""
    return incoming.unionByName(stored.select(*incoming.columns))
