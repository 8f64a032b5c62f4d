"""Persist and log data quality findings so that operators can see what a job skipped."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from tramline.sources import parquet, versions

log = logging.getLogger(__name__)


def store_findings(findings: DataFrame, path: str, what: str) -> DataFrame:
    """Write a run's findings as a new table version and return them. If there are any, log their count and path."""
    metrics = Observation()
    version_path = versions.publish(
        findings.observe(metrics, count("*").alias("rows")), path
    )
    if metrics.get["rows"]:
        log.warning("%s: %d, listed in %s", what, metrics.get["rows"], version_path)
    return parquet.read_table(
        findings.sparkSession, version_path, dict(findings.dtypes)
    )
