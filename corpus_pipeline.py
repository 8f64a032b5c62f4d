"""Preprocess raw documents into training token ids: filter, deduplicate, redact, mix and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. Every stage except the last preserves its input columns,
regardless of their names. All stages accept empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tramline.llm.corpus import load, get_tokenizer_path
from tramline.llm.jaccard_join import drop_near_duplicates
from tramline.llm.mixing import sample_mix
from tramline.llm.pieces import encode_documents
from tramline.llm.pii import redact_pii
from tramline.llm.quality import filter_by_quality
from tramline.llm.queries import PIECE_MODEL
from tramline.session import build_session
from tramline.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and outliers within each language and source."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each cluster (nulls last)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type. No rows are dropped, and null text stays null."""
    return redact_pii(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing by source, language and topic. Null is treated as its own category."""
    return sample_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each full text as SentencePiece ids and verify them by decoding. Null or empty text yields no ids."""
    return encode_documents(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session("corpus-pipeline"), data_dir).write.parquet(output_dir)
