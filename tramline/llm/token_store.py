"""ORC storage for a tokenized corpus, sorted by ascending ``doc_id``.

``<path>/ids`` has one row per document. ORC stores the token ids as one run-length encoded integer stream per
stripe, and keeps a row index and a Bloom filter on ``doc_id`` for every thousand rows. Stripes are read in
parallel, and predicate pushdown on ``doc_id`` skips files, stripes and row groups using their metadata.

``<path>/shards`` is written last. It has one row per file, with the global offset of the file's first token.
Document offsets are relative to their file, so write tasks can run independently.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from tramline.llm.byte_bpe import TextEncoder
from tramline.llm.tasks import broadcast_with_worker_cache, slice_batches
from tramline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bytes of text encoded per batch. Larger batches contain more repeated words.
_BATCH_BYTES = 16 << 20
_TOKEN_IDS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, first_token bigint"
_ORC_OPTIONS = {
    "compression": "zstd",
    # Format 0.12 supports version 2 of integer run-length encoding (RLEv2).
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are large, so the writer must check the stripe size after every batch.
    "orc.rows.between.memory.checks": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int = 0,
    shards: int | None = None,
    stripe_bytes: int = 32 << 20,
) -> None:
    """Tokenize each document in full, append ``eos_token_id``, and write a new store. Fails if one exists at ``path``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the submitting machine. ``shards`` is the number of files
    and defaults to the session's shuffle partition count. Null or empty text yields only the EOS token. Null
    document ids sort first, and rows with duplicate ids are all stored, ordered by text hash. Empty input produces
    an empty store.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_with_worker_cache(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(
            shards or int(spark.conf.get("spark.sql.shuffle.partitions")), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
    )
    encoded = sorted_docs.mapInArrow(
        lambda batches: _encode_shard(batches, get_encoder(), eos_token_id),
        _TOKEN_IDS_SCHEMA,
    )
    encoded.write.options(**_ORC_OPTIONS).option("orc.stripe.size", stripe_bytes).orc(
        f"{path}/ids"
    )

    by_shard = _read_table(spark, path, "ids", _TOKEN_IDS_SCHEMA).groupBy("shard")
    shard_stats = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    first_token = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shard_stats.withColumn("first_token", first_token).write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every document."""
    docs = _read_table(spark, path, "ids", _TOKEN_IDS_SCHEMA).join(
        _read_table(spark, path, "shards", _SHARDS_SCHEMA), "shard"
    )
    return docs.selectExpr("doc_id", "first_token + offset AS start", "n_tokens", "ids")


def _read_table(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(f"{path}/{table}")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_token_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in slice_batches(batches, _BATCH_BYTES):
        encoded = encoder.encode(batch["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_token_id
        )
        offsets = encoded.offsets.to_numpy() + np.arange(len(encoded) + 1)
        yield (
            batch.drop_columns("text")
            .append_column("offset", tokens_written + offsets[:-1])
            .append_column("n_tokens", np.diff(offsets))
            .append_column("ids", pa.ListArray.from_arrays(offsets, ids))
        )
        tokens_written += ids.size
