"""Period rotation and compaction, which keep refresh cost bounded as the lake grows.

Spark's commit logs and checkpoints track every file indefinitely, and ingestion writes many files. The lake is
therefore split into *periods*, e.g. weeks, each with its own raw directory, fact directory and checkpoints. A refresh
reads only the logs of the current period. Earlier periods are compacted into plain tables, which are read by date.
"""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.timekeys import UTC
from tramline.plans.maintenance import compact_raw_telemetry
from tramline.plans.telemetry import refresh_lake, start_lake_ingest
from tramline.sources import parquet, storage
from tramline.sources.lake import SERVICE_DATE_PARTITION_COLUMNS, Lake, read_delay_facts
from tramline.sources.messages import MessageFolder, MessageSource
from tramline.streaming.ingest import skip_existing_files


def rotate_lake_period(
    spark: SparkSession,
    lake: Lake,
    source: MessageSource,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    time_zone: str = UTC,
) -> Lake:
    """Close the current period and open the next, which resumes ingestion at the first unprocessed message.

    Stop continuous ingestion first and restart it afterwards. An interrupted run is safe to retry.
    """
    next_lake = replace(lake, period=lake.period + 1)
    if isinstance(source, MessageFolder):
        # A file arriving between these two steps would be skipped unread, so repeat until the listing is stable.
        source_files = None
        while source_files != (source_files := source.files(spark)):
            start_lake_ingest(spark, lake, source, None, rules).awaitTermination()
            skip_existing_files(
                spark,
                source,
                next_lake.raw_telemetry,
                next_lake.period_checkpoint("ingest"),
            )
    else:
        start_lake_ingest(spark, lake, source, None, rules).awaitTermination()
    refresh_lake(spark, lake, None, rules, time_zone)

    for path in (next_lake.raw_telemetry, next_lake.delay_facts):
        storage.make_dirs(spark, path)
    next_lake.record(spark)
    return next_lake


def compact_lake(spark: SparkSession, lake: Lake) -> Lake:
    """Compact the closed periods into a few large files and switch the lake's reads over to them.

    Safe to run during ingestion. The original small files are left in place but are no longer read.
    """
    for period in range(lake.compacted, lake.period):
        period_lake = replace(lake, period=period)
        compact_raw_telemetry(
            spark,
            period_lake.raw_telemetry,
            lake.compacted_telemetry(period),
            mode="overwrite",
        )
        facts = read_delay_facts(spark, period_lake.delay_facts).withColumn(
            "period", lit(period)
        )
        parquet.replace_partitions(
            facts, lake.compacted_facts, [*SERVICE_DATE_PARTITION_COLUMNS, "period"]
        )
        lake = replace(lake, compacted=period + 1)
        lake.record(spark)
    return lake
