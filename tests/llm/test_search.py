"""Test top-k search against brute-force scoring."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns
from tests.rows import columns
from tramline.definitions import load_sql_definition
from tramline.llm.queries import nearest_embeddings
from tramline.llm.search import ImpactIndex, choose_block_count, quantise, top_k

MATRICES = arrays(
    np.int64,
    array_shapes(min_dims=2, max_dims=2, max_side=40),
    elements=st.integers(-300, 300),
)


@settings(max_examples=300, deadline=None)
@given(MATRICES, st.integers(1, 6))
def test_index_search_matches_brute_force(vectors, k):
    scores = vectors @ vectors[0]
    top_rows, top_scores = ImpactIndex(vectors).search(
        vectors[0], k, np.arange(len(vectors)) > 0
    )
    assert (
        list(zip(-top_scores, top_rows))
        == sorted((-scores[row], row) for row in range(1, len(vectors)))[:k]
    )


def test_early_termination_skips_postings_without_losing_recall():
    vectors = np.random.default_rng(1).normal(0, 32, (4000, 64)).astype(np.int64)
    index = ImpactIndex(vectors)
    for row in range(50):
        top_rows, _ = index.search(vectors[row], 5, np.arange(4000) != row)
        assert (
            top_rows.tolist()
            == np.argsort(-vectors @ vectors[row], kind="stable")[1:6].tolist()
        )
    assert index.postings_read < 0.75 * 50 * vectors.size


def test_sharded_search_matches_brute_force_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(2).integers(-9, 10, (300, 6))
    matrix[::3] = matrix[0]
    vectors_df = with_conflicting_columns(
        columns(spark, vec_id=list(range(300)), vector=matrix.tolist())
    )
    scores = matrix @ matrix.T
    expected = [
        (query, rank, neighbour, scores[query, neighbour])
        for query in range(0, 300, 10)
        for rank, neighbour in enumerate(
            sorted(set(range(300)) - {query}, key=lambda v: (-scores[query, v], v))[:4],
            1,
        )
    ]
    result_df = top_k(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 4, shard_size=40, block_size=8
    )
    assert sorted(result_df.collect()) == expected


def test_block_count_replicates_vectors_only_for_memory_or_parallelism():
    assert choose_block_count(200_000, 8192, shards=1221, tasks=200) == 25
    assert choose_block_count(8000, 8192, shards=50, tasks=200) == 4
    assert choose_block_count(20, 8192, shards=1, tasks=200) == 1


@pytest.fixture(scope="module")
def odd_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [-1.0, 1.0, 5.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id bigint, vector array<float>"
    )
    return df.withColumn("vector", quantise(col("vector")))


def test_top_k_handles_edge_case_vectors(odd_vectors):
    result_df = top_k(
        odd_vectors.where("vec_id IN (0, 4, 6) OR vec_id IS NULL"),
        odd_vectors,
        5,
        shard_size=1,
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 256 * 256),
        (0, 2, 2, 0),
        (0, 3, 3, -256 * 257),
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("queries", "candidates"),
    [("false", "true"), ("true", "false"), ("vec_id = 0",) * 2],
)
def test_top_k_returns_no_rows_for_empty_input_or_self_match(
    odd_vectors, queries, candidates
):
    assert (
        top_k(odd_vectors.where(queries), odd_vectors.where(candidates), 5).collect()
        == []
    )


def test_sample_results_match_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(
            load_sql_definition(nearest_embeddings)
        ).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)
