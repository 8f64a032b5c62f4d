"""Helpers for building sinks and starting streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.operators.telemetry import parse_messages
from tramline.session import cached
from tramline.sources import storage
from tramline.sources.messages import LATEST, MessageFolder, MessageSource

DEFAULT_INTERVAL = "10 seconds"

_SUBSCRIBED_MARKER = "_subscribed"

Sink = Callable[[DataFrame], DataStreamWriter]
BatchFunction = Callable[[DataFrame, int], None]


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def subscribe(
    spark: SparkSession,
    source: MessageSource,
    sink: Sink,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Stream messages to a sink from the source's starting position, or resume from the checkpoint.

    Spark's file source always starts with the oldest file. To start from the latest position, the first run
    marks existing files as processed in the checkpoint without reading them. A marker file prevents restarts
    from skipping files, even if the source was empty on the first run.
    """
    if isinstance(source, MessageFolder) and not storage.exists(
        spark, f"{checkpoint}/{_SUBSCRIBED_MARKER}"
    ):
        if source.starting_position == LATEST:
            pass_over(spark, source, sink, checkpoint)
        else:
            storage.touch(spark, f"{checkpoint}/{_SUBSCRIBED_MARKER}")
    return start(sink(source.read(spark)), checkpoint, interval)


def pass_over(
    spark: SparkSession, source: MessageFolder, sink: Sink, checkpoint: str
) -> None:
    """Mark existing source files as processed in the checkpoint without reading them."""
    start(sink(source.pass_over(spark)), checkpoint, None).awaitTermination()
    storage.touch(spark, f"{checkpoint}/{_SUBSCRIBED_MARKER}")


def parquet_append_sink(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer for Spark's Parquet sink, whose commit log hides uncommitted files from readers."""
    writer = df.writeStream.format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def for_each_batch(df: DataFrame, process_batch: BatchFunction) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that caches each micro-batch so it is read and parsed only once."""

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            process_batch(batch, batch_id)

    return df.writeStream.foreachBatch(process_cached_batch)


def parsed_batch_sink(
    columns: Sequence[str],
    process_batch: BatchFunction,
    rules: DelayRules = DEFAULT_DELAY_RULES,
) -> Sink:
    """Build a sink that parses messages and passes the selected columns of each micro-batch to ``process_batch``."""
    return lambda messages: for_each_batch(
        parse_messages(messages, rules).select(*columns), process_batch
    )
