"""Append-only tables, where the cost of a micro-batch scales with the batch size rather than the table size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from tramline.functions.timekeys import is_plausible_second, epoch_period_index
from tramline.operators.ranking import select_max_per_key
from tramline.schemas import Schema
from tramline.sources import parquet, storage
from tramline.streaming.tables import LiveTable

# Every MERGE_EVERY batches, compact periods that have more than MAX_FOLDERS batch directories.
MERGE_EVERY, MAX_FOLDERS = 120, 24


@dataclass(frozen=True)
class EventLog:
    """A log of rows with a ``timestamp`` in epoch seconds, partitioned by its ``period`` and by ``batch_id``.

    If ``key`` is set, a row supersedes the row with the same key from an earlier batch, and a ``withdrawn`` row
    acts as a tombstone. Updates must keep the original timestamp.
    """

    path: str
    schema: Schema
    period_seconds: int
    key: tuple[str, ...] = ()

    @property
    def _table(self) -> LiveTable:
        return LiveTable(
            self.path,
            {**self.schema, "period": "bigint", "batch_id": "bigint"},
            "period",
        )

    @property
    def _period(self) -> Column:
        timestamp = col("timestamp")
        return when(
            is_plausible_second(timestamp),
            epoch_period_index(timestamp, self.period_seconds),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._current(self._table.read(spark))

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._table.append(df.withColumn("period", self._period), batch_id)

    def look_up(
        self, df: DataFrame, first: Column, last: Column, batch_id: int
    ) -> DataFrame:
        """Return rows from earlier batches whose timestamp is in [``first``, ``last``] for any row of ``df``.

        Ranges that start in the same period are merged, which limits them to one per period but may return extra
        rows. Only overlapping periods are listed, and within those the scan skips files and pages using statistics.
        """
        spark = df.sparkSession
        period_seconds = self.period_seconds
        stored_periods = self._table.stored_partitions(spark) - {None}
        merged_ranges = df.groupBy(epoch_period_index(first, period_seconds)).agg(
            F.min(first), F.max(last)
        )
        ranges = (
            [(low, high) for _, low, high in merged_ranges.collect()]
            if stored_periods
            else []
        )
        overlapping_periods = [
            period
            for period in stored_periods
            if any(
                low // period_seconds <= int(period) <= high // period_seconds
                for low, high in ranges
            )
        ]
        range_predicate = (
            " OR ".join(
                f"timestamp >= {low}L AND timestamp <= {high}L" for low, high in ranges
            )
            or "false"
        )
        return self._current(
            self._table.read(spark, overlapping_periods).where(
                f"batch_id < {batch_id} AND ({range_predicate})"
            )
        )

    def merge_batches(self, batch: DataFrame, batch_id: int) -> None:
        """Periodically compact the small directories in the batch's periods and the periods just before them.

        Call this before any other processing of the batch. Rows are staged first so that a retry can finish
        an interrupted compaction.
        """
        if not batch_id or batch_id % MERGE_EVERY:
            return
        spark = batch.sparkSession
        staging_path = f"{self.path}/_merging/rows"
        marker = f"{staging_path}/_batch_{batch_id}"
        if not storage.exists(spark, marker):
            candidate_periods = batch.select(
                explode(array(self._period, self._period - 1)).alias("period")
            )
            period_paths = {
                period: self._folder(period)
                for period in self._table.partitions_of(candidate_periods)
            }
            periods_to_compact = [
                period
                for period in period_paths
                if len(storage.list_dir(spark, period_paths[period])) > MAX_FOLDERS
            ]
            parquet.replace_table(
                self._table.read(spark, periods_to_compact).where(
                    f"batch_id < {batch_id}"
                ),
                staging_path,
                ["period"],
            )
            storage.touch(spark, marker)
        for period in parquet.list_partition_values(spark, staging_path, "period"):
            current_rows = self._current(
                parquet.read_partitions(
                    spark, staging_path, self._table.schema, "period", [period]
                )
            )
            parquet.replace_table(
                current_rows.withColumn("batch_id", lit(batch_id - 1)),
                self._folder(period),
                ["batch_id"],
            )

    def _folder(self, period: str | None) -> str:
        return parquet.partition_path(self.path, "period", period)

    def _current(self, df: DataFrame) -> DataFrame:
        if self.key:
            df = select_max_per_key(
                df,
                self.key,
                ["batch_id", *(name for name in self.schema if name not in self.key)],
            )
        return df.where(
            "NOT withdrawn" if "withdrawn" in self.schema else "true"
        ).select(*self.schema)
