"""Queries that run each operator with its production settings on a full table from a data directory."""

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    to_json,
    transform,
)

from tramline.llm.corpus import load, get_tokenizer_path
from tramline.llm.jaccard_join import cluster_near_duplicates
from tramline.llm.languages import identify_languages, train_language_model
from tramline.llm.mixing import plan_mix
from tramline.llm.pieces import encode_documents
from tramline.llm.pii import detect_pii
from tramline.llm.quality import assess_quality
from tramline.llm.search import quantise, top_k
from tramline.llm.tasks import map_column
from tramline.llm.token_store import read_token_store, write_token_store
from tramline.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_host_words,
    train_url_model,
)
from tramline.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# PII types that are reported regardless of context.
BASE_PII_TYPES = ("email", "ip", "card", "phone")
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return assess_quality(load(spark, data_dir, "documents"))


def raked_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a 50% token sample with flattened margins."""
    return plan_mix(load(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest for the base PII types, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(load(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's location, length and checksum."""
    path = new_scratch_path(spark, "token-store")
    write_token_store(
        load(spark, data_dir, "documents"), path, get_tokenizer_path(BYTE_TOKENIZER)
    )

    def compute_checksum(ids: np.ndarray) -> tuple[int]:
        return (zlib.crc32(ids.astype("<u4")),)

    return map_column(
        read_token_store(spark, path),
        "ids",
        "ids_crc32 bigint",
        lambda: compute_checksum,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked using rules or a tree model trained on weakly labelled crawl URLs."""
    pages = load(spark, data_dir, "pages")
    return classify_urls(pages, train_url_model(label_by_host_words(pages)), URL_RULES)


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the documents from model training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        to_json("mixture").alias("mixture"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(
        load(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantised inner product, excluding self-matches."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)
