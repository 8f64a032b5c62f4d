"""Intermediate tables, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives the executors that computed it, cuts the lineage of iterative jobs, and tells the
optimizer its true size, so that it is broadcast in a join only if it really is small.
"""

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from tramline.sources import storage


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_scratch_root(spark).rstrip('/')}/tramline-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. The table is deleted when the application exits.

    With ``large_rows``, the Parquet writer checks its buffer size after every row instead of every 100 or more.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    write_options = (
        {f"parquet.page.size.row.check.{bound}": 1 for bound in ("min", "max")}
        if large_rows
        else {}
    )
    df.write.options(**write_options).parquet(path, mode="errorifexists")
    storage.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and, in the same pass, count all rows or those matching ``condition``."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    return (
        materialize(df.observe(observation, count_expr.alias("rows")), label),
        observation.get["rows"],
    )


def materialize_and_release_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Run :func:`materialize` on a large intermediate result, then trigger GC so Spark cleans up its shuffle files.

    Spark removes them only once the JVM garbage-collects the finished plan, which can otherwise take 30 minutes.
    """
    materialized_df = materialize(df, label)
    df.sparkSession._jvm.java.lang.System.gc()
    return materialized_df


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tramline-"))
    return sc.getCheckpointDir()
