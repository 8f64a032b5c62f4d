"""Data lake path layout and readers for the telemetry tables."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tramline.schemas import (
    DELAY_FACTS_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_TELEMETRY_SCHEMA,
    ROUTE_PERFORMANCE_SCHEMA,
)
from tramline.sources import storage
from tramline.sources.parquet import (
    partition_filter,
    list_partition_values,
    read_partitions,
    read_table,
)
from tramline.sources.scratch import new_scratch_path

# Raw telemetry is partitioned by ingestion time; derived tables are partitioned by event time.
ARRIVAL_PARTITION_COLUMNS = ("ingest_date", "ingest_hour")
SERVICE_DATE_PARTITION_COLUMNS = ("service_date",)

Folders = str | Sequence[str]


@dataclass(frozen=True)
class Lake:
    """The standard directory layout under a lake root.

    Readers of the raw directory see only files committed by the ingest job, so raw telemetry that predates the job
    stays in a separate directory, ``history``. It must be set from the lake's first run onward, or not at all.

    Raw telemetry and facts are written to the directories of the open ``period``. The first ``compacted`` periods
    are read from their compacted copies; see :mod:`tramline.plans.periods`.
    """

    root: str
    history: str | None = None
    period: int = 0
    compacted: int = 0

    @classmethod
    def at(cls, spark: SparkSession, root: str, history: str | None = None) -> "Lake":
        """Load the lake under ``root`` at its latest recorded period."""
        period_markers = (
            tuple(map(int, name.split("-")))
            for name in storage.list_dir(spark, f"{root}/periods")
        )
        return cls(root, history, *max(period_markers, default=(0, 0)))

    def record(self, spark: SparkSession) -> None:
        """Persist ``period`` and ``compacted`` as a marker file for :meth:`at` to read."""
        storage.touch(spark, f"{self.root}/periods/{self.period}-{self.compacted}")

    @classmethod
    def scratch(cls, spark: SparkSession, history: str | None = None) -> "Lake":
        """Return a new lake in the shared scratch directory."""
        return cls(new_scratch_path(spark, "lake"), history)

    @property
    def raw_telemetry(self) -> str:
        return self._of_period(f"{self.root}/raw/vehicle_telemetry")

    @property
    def all_raw_telemetry(self) -> list[str]:
        ingested_paths = [
            *map(self.compacted_telemetry, range(self.compacted)),
            *(p.raw_telemetry for p in self.uncompacted),
        ]
        return (
            ingested_paths if self.history is None else [*ingested_paths, self.history]
        )

    @property
    def uncompacted(self) -> list["Lake"]:
        """One ``Lake`` per uncompacted period, ending with the open period."""
        return [
            replace(self, period=period)
            for period in range(self.compacted, self.period + 1)
        ]

    def compacted_telemetry(self, period: int) -> str:
        return f"{self.root}/raw/compacted_telemetry/{period}"

    @property
    def compacted_facts(self) -> str:
        return f"{self.root}/curated/facts/compacted_delay_facts"

    @property
    def raw_schedules(self) -> str:
        return f"{self.root}/raw/gtfs"

    @property
    def delay_facts(self) -> str:
        return self._of_period(f"{self.root}/curated/facts/delay_facts")

    @property
    def schedules(self) -> str:
        return f"{self.root}/curated/gtfs"

    @property
    def route_performance(self) -> str:
        return self.analytics("route_performance")

    @property
    def mart(self) -> str:
        return self.analytics("route_performance_mart")

    def analytics(self, table: str) -> str:
        return f"{self.root}/analytics/{table}"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"

    def period_checkpoint(self, job: str) -> str:
        """Return the checkpoint path for a job that uses a new checkpoint in each period."""
        return self._of_period(self.checkpoint(job))

    def _of_period(self, path: str) -> str:
        return f"{path}-{self.period}" if self.period else path


def read_raw_telemetry(
    spark: SparkSession, path: str, **extra_columns: str
) -> DataFrame:
    """Read all ingested columns. Here and below, ``extra_columns`` maps additional column names to types."""
    return read_table(spark, path, {**RAW_TELEMETRY_SCHEMA, **extra_columns})


def read_reported_fields(spark: SparkSession, paths: Folders) -> DataFrame:
    """Read raw telemetry from one or more directories, excluding the columns derived during ingestion."""
    directories = [paths] if isinstance(paths, str) else paths
    return reduce(
        DataFrame.union,
        (read_table(spark, directory, MESSAGE_SCHEMA) for directory in directories),
    )


def read_delay_facts(spark: SparkSession, path: str, **extra_columns: str) -> DataFrame:
    return read_table(spark, path, {**DELAY_FACTS_SCHEMA, **extra_columns})


def read_lake_facts(
    spark: SparkSession, lake: Lake, dates: Collection[str | None] | None = None
) -> DataFrame:
    """Read facts from all periods. ``dates`` filters by service date and avoids listing other compacted partitions."""
    facts_df = reduce(
        DataFrame.union,
        (read_delay_facts(spark, period.delay_facts) for period in lake.uncompacted),
    )
    if dates is None:
        dates = list_partition_values(spark, lake.compacted_facts, "service_date")
    else:
        facts_df = facts_df.where(partition_filter("service_date", dates))
    compacted_df = read_partitions(
        spark,
        lake.compacted_facts,
        {**DELAY_FACTS_SCHEMA, "period": "int"},
        "service_date",
        dates,
    )
    return facts_df.union(
        compacted_df.where(f"period < {lake.compacted}").drop("period")
    )


def read_route_performance(
    spark: SparkSession, path: str, **extra_columns: str
) -> DataFrame:
    return read_table(spark, path, {**ROUTE_PERFORMANCE_SCHEMA, **extra_columns})
