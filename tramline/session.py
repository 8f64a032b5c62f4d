"""Spark session builders and execution helpers.

These settings do not affect job results: every job also runs in a caller-provided session, regardless of
its time zone.
"""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations repeat their plans. The default codegen cache of 100 classes is too small for them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, every stream and cloned session has its own class loader and recompiles the same code.
    "spark.sql.artifact.isolation.enabled": "false",
}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = RLock()


def build_session(
    app_name: str = "tramline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for small datasets."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings={**local_settings, **(settings or {})})


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster underutilized."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Partitions lost by an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_evenly(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key into the session's configured number of shuffle partitions.

    Use this for rows that are small but expensive to process, which adaptive query execution would otherwise
    coalesce into a few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def coalesce_scan(scan: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files into a few waves of tasks, without a shuffle.

    Spark assigns at most 32 files to a task, however small they are, so task startup can cost more than the read.
    """
    return scan.coalesce(_target_task_count(scan.sparkSession))


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing within a ``with`` block to a few waves of tasks instead of one task per directory.

    The setting is session-wide, so a lock serializes threads and the previous value is restored on exit.
    """
    with _LISTING_LOCK:
        previous_parallelism = spark.conf.get(_LISTING_TASKS)
        spark.conf.set(
            _LISTING_TASKS, min(int(previous_parallelism), _target_task_count(spark))
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_TASKS, previous_parallelism)


def shuffled(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the next join is broadcast.

    Spark estimates table size from file size. Highly compressible tables, such as daily schedule snapshots, are
    hundreds of times larger in memory.
    """
    return rows.hint("merge")


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _target_task_count(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )
