"""Telemetry message sources: a Kafka topic or an equivalent Parquet directory.

Both produce a stream of ``message_id``, ``broker_time`` and ``value``. ``starting_position`` applies only to a
new checkpoint: ``latest`` skips existing messages and ``earliest`` reads them. A restart always resumes from the
checkpoint, and a large backlog is split into micro-batches of bounded size.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from tramline.schemas import ENVELOPE_SCHEMA
from tramline.sources import storage
from tramline.sources.parquet import MAX_BATCH_BYTES, read_table, stream_table

EARLIEST = "earliest"
LATEST = "latest"

# A Kafka message ID packs the offset into the low bits and the partition into the high bits.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` connector.

    ``options`` holds additional connector options, such as ``kafka.security.protocol``. They may contain
    credentials, so they are excluded from ``repr``.
    """

    servers: str
    topic: str
    starting_position: str = LATEST
    batch_messages: int = 1_000_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        _validate_starting_position(self.starting_position)

    def reader_options(self) -> dict[str, object]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_position,
            "maxOffsetsPerTrigger": self.batch_messages,
            **self.options,
        }

    def writer_options(self) -> dict[str, object]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return to_message_envelopes(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def after(self, spark: SparkSession, checkpoint: str) -> "KafkaTopic":
        """Return a copy that starts from another query's last committed offsets. That query must be stopped."""
        last_batch_id = max(
            int(name)
            for name in storage.list_dir(spark, f"{checkpoint}/commits")
            if name.isdigit()
        )
        *_, (offsets,) = spark.read.text(
            f"{checkpoint}/offsets/{last_batch_id}"
        ).collect()
        return replace(self, options={**self.options, "startingOffsets": offsets})

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each row's ``value``. Delivery is at-least-once: a retried task resends its messages."""
        payloads_df.select("value").write.save(format="kafka", **self.writer_options())


@dataclass(frozen=True)
class MessageFolder:
    """An append-only directory of Parquet message files, such as a topic archive."""

    path: str
    starting_position: str = LATEST
    batch_bytes: int = MAX_BATCH_BYTES

    def __post_init__(self) -> None:
        _validate_starting_position(self.starting_position)

    def read(self, spark: SparkSession) -> DataFrame:
        return stream_table(spark, self.path, ENVELOPE_SCHEMA, self.batch_bytes)

    def files(self, spark: SparkSession) -> set[str]:
        return set(read_table(spark, self.path, ENVELOPE_SCHEMA).inputFiles())

    def pass_over(self, spark: SparkSession) -> DataFrame:
        """Return a stream that marks files as processed without opening them, as its filter prunes every file."""
        return self.read(spark).where("_metadata.file_size < 0")


MessageSource = KafkaTopic | MessageFolder


def to_message_envelopes(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the envelope schema shared by all sources."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return kafka_df.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").alias("broker_time"),
        "value",
    )


def _validate_starting_position(position: str) -> None:
    if position not in (EARLIEST, LATEST):
        raise ValueError(
            f"starting position must be {EARLIEST!r} or {LATEST!r}, got {position!r}"
        )
