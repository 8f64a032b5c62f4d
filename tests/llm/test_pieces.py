"""Test streaming Viterbi against full-lattice search and SentencePiece, and verify lossless round trips."""

from collections import Counter
from itertools import cycle, islice
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import documents, edge_case_rows, generate_text
from tramline.llm.corpus import get_tokenizer_path
from tramline.llm.pieces import (
    BoundedCache,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from tramline.llm.queries import PIECE_MODEL, sentence_pieces
from tramline.llm.viterbi import StreamingViterbi


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(PIECE_MODEL)


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-6, -1), min_size=1
    ),
    st.text("aabbc"),
)
def test_streaming_viterbi_matches_full_lattice_search(scores, text):
    pieces = {
        piece: (piece_id, score)
        for piece_id, (piece, score) in enumerate(scores.items())
    }
    vocab = {char: (ord(char), min(scores.values()) - 10) for char in text} | pieces
    best_paths = [(0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (best_paths[start], vocab[text[start:end]])
            for start in range(end)
            if text[start:end] in vocab
        ]
        paths = [
            (total + score, [*ids, piece_id])
            for (total, ids), (piece_id, score) in candidates
        ]
        best_paths.append(max(paths, key=lambda path: path[0]))
    assert (
        list(StreamingViterbi(pieces, lambda char: (ord(char),)).segment(text))
        == best_paths[-1][1]
    )


def test_streaming_viterbi_emits_ids_incrementally():
    viterbi = StreamingViterbi(
        {"a": (0, -2), "b": (1, -2), "ab": (2, -1), "c": (3, -1)}, tuple
    )
    stream = islice(cycle("abc"), 1000)
    assert list(islice(viterbi.segment(stream), 6)) == [2, 3] * 3
    assert len(list(stream)) >= 1000 - 12


def test_word_cache_is_bounded_and_retains_earliest_entries():
    cache = BoundedCache(str.encode, capacity=20, longest=3)
    assert [cache[str(i)] for i in range(2000)] == [
        str(i).encode() for i in range(2000)
    ]
    assert len(cache) <= 20 and "0" in cache and "1999" not in cache


def test_unigram_ids_match_sentencepiece(model_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    # Use synthetic scores that sum exactly in float32.
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -4 - (piece_id * 37 % 512) / 64
    serialized = model.SerializeToString()
    codec = PieceCodec(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = [
        generate_text(1),
        generate_text(2, lang="de"),
        generate_text(3, 400).replace(" ", ""),
        "  a\r\n\t😀漢  b ",
        "a" * 999,
        " " * 70,
    ]
    assert [codec.encode(text).tolist() for text in texts] == reference.encode(texts)


def test_bpe_ids_match_sentencepiece(model_path):
    codec = PieceCodec(Path(model_path).read_bytes())
    reference = SentencePieceProcessor(model_file=model_path)
    fragments = [
        "the",
        "ing",
        "tion",
        "aaaaaaa",
        "=====",
        " " * 9,
        ");\r",
        *"  ant\n\t.0é漢😀▁\x00",
    ]

    @settings(max_examples=1500, deadline=None)
    @given(st.lists(st.sampled_from(fragments), max_size=40).map("".join) | st.text())
    @example(generate_text(3, 400).replace(" ", "") + "a" * 999)
    def assert_matches_reference(text):
        assert codec.encode(text).tolist() == reference.encode(text)

    assert_matches_reference()


def test_edge_case_rows_round_trip_with_both_decoders(spark, model_path):
    encoded_df = encode_documents(documents(spark, edge_case_rows()), model_path)
    expected = Counter((row["doc_id"], row["text"] or "") for row in edge_case_rows())
    assert Counter(decode_documents(encoded_df, model_path).collect()) == expected

    rows = encoded_df.collect()
    reference = SentencePieceProcessor(model_file=model_path)
    assert (
        Counter(
            (row.doc_id, reference.decode(row.ids) if row.ids else "") for row in rows
        )
        == expected
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert encode_documents(documents(spark, []), model_path).collect() == []


def test_handles_invalid_ids_and_lossy_text(spark, model_path):
    rows = [(1, None), (2, [1, 272, 2]), (3, [None, -1, 10**6]), (4, [258])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    decoded = dict(decode_documents(encoded_df, model_path).collect())
    assert decoded == {1: None, 2: "the", 3: "⁇  ⁇  ⁇ ", 4: "\ufffd"}
    lossy_df = spark.createDataFrame([(1, "a▁b")], "doc_id int, text string")
    assert not encode_documents(lossy_df, model_path).first().round_trip


def test_sample_ids_match_sentencepiece(spark, sample_dir, model_path):
    actual = sorted(sentence_pieces(spark, sample_dir).collect())
    texts = [
        row.text
        for row in sorted(
            spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
        )
    ]
    assert [row.ids for row in actual] == SentencePieceProcessor(
        model_file=model_path
    ).encode(texts)
    assert all(row.round_trip for row in actual)
