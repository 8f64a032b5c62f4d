"""Test stored token IDs against the reference tokenizer, and verify the ORC file layout."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.samples import (
    document,
    documents,
    edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tramline.llm.byte_bpe import TextEncoder
from tramline.llm.corpus import get_tokenizer_path
from tramline.llm.queries import BYTE_TOKENIZER, stored_token_ids
from tramline.llm.token_store import read_token_store, write_token_store


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr("tramline.llm.byte_bpe._KNOWN_WORDS", 300)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        "the",
        "It",
        "'s",
        "'ll",
        "<|endoftext|>",
        "42",
        "...",
        *"    \n\t\r.'é×ß漢😀\u00a0\u2003\x1c\x85\x00",
    ]

    @settings(max_examples=1500, deadline=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(fragments), max_size=20).map("".join)
        )
    )
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array(["cut off", *texts, "too"])[1:-1]).to_pylist()
            == expected
        )

    assert_matches_reference()


def test_sample_tokens_are_stored_in_doc_id_order(spark, sample_dir, ids_of):
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = ids_of(row["text"])
        expected.append(
            (
                row["doc_id"],
                offset,
                len(ids),
                zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)),
            )
        )
        offset += len(ids)
    assert sorted(stored_token_ids(spark, sample_dir).collect()) == expected


def test_edge_case_rows_round_trip_with_contiguous_offsets(
    spark, tmp_path, vocabulary, ids_of
):
    write_token_store(
        documents(spark, edge_case_rows()), str(tmp_path), vocabulary, shards=4
    )
    stored = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    expected = Counter(
        (row["doc_id"], *ids_of(row["text"])) for row in edge_case_rows()
    )
    assert Counter((row.doc_id, *row.ids) for row in stored) == expected
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row.doc_id for row in stored[2:]),
    ]


def test_empty_store_is_readable_and_overwrite_raises(spark, tmp_path, vocabulary):
    write_token_store(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_store(documents(spark, []), str(tmp_path), vocabulary)


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, set_conf, tmp_path, vocabulary
):
    docs_df = documents(
        spark, [document(2 * i, generate_text(i, 20)) for i in range(8000)]
    )
    write_token_store(
        docs_df, str(tmp_path), vocabulary, shards=1, stripe_bytes=64 << 10
    )
    (file_path,) = tmp_path.glob("ids/*.orc")
    assert (
        orc.ORCFile(file_path).nstripes > 3
        and orc.ORCFile(file_path).row_index_stride == 1000
    )

    orc_file = spark._jvm.org.apache.orc.OrcFile
    hadoop = spark._jvm.org.apache.hadoop
    reader = orc_file.createReader(
        hadoop.fs.Path(str(file_path)),
        orc_file.readerOptions(hadoop.conf.Configuration()),
    )
    *_, id_encoding = (
        reader.rows().readStripeFooter(reader.getStripes()[0]).getColumnsList()
    )
    assert id_encoding.getKind().toString() == "DIRECT_V2"

    assert "EqualTo(doc_id,5000)" in get_executed_plan(
        read_token_store(spark, str(tmp_path)).where("doc_id = 5000")
    )

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(str(file_path)).where(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd ID falls within a row group's min/max range, so only the Bloom filter can prune that group.
    assert 0 < count_scanned_rows(5000) <= 1000 and count_scanned_rows(5001) == 0

    set_conf("spark.sql.files.maxPartitionBytes", 64 << 10)
    assert (
        spark.read.orc(str(file_path))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 3
    )
