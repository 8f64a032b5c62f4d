"""SentencePiece encoding (using streaming Viterbi) and decoding. Neither requires a shuffle.

Token ids match the ``sentencepiece`` library for both unigram and BPE models. A unigram model scores each piece. A
BPE model scores merges, so it is expressed as a constraint on transitions: a sequence of pieces is a valid BPE
encoding if and only if re-encoding the text of each adjacent pair yields the same pair (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). This leaves one path to each boundary. User-defined symbols get no special
treatment.
"""

import math
import re
from array import array
from collections.abc import Callable, Sized
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tramline.llm.tasks import ValueFunction, map_column, broadcast_with_worker_cache
from tramline.llm.viterbi import StreamingViterbi
from tramline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_LETTER = r"[^\W\d_¹²³]"
# Pre-tokenization patterns, finest first: split at spaces and letter boundaries, at spaces only, or not at all.
_WORD_PATTERNS = (
    f"▁*+(?:{_LETTER}++|(?:(?!{_LETTER})[^▁])+)|▁+",
    "▁*+[^▁]+|▁+",
    "(?s).+",
)


class BoundedCache(dict):
    """Size-limited memoization cache that only stores keys of length at most ``longest``.

    When full, it evicts the newest quarter of its entries, because frequent keys tend to be inserted first.
    """

    def __init__(
        self,
        function: Callable[[Sized], object],
        capacity: int = 600_000,
        longest: int = 48,
    ):
        super().__init__()
        self._function = function
        self._capacity = capacity
        self._longest = longest

    def __missing__(self, key: Sized) -> object:
        value = self._function(key)
        if len(key) <= self._longest:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[key] = value
        return value


class PieceCodec:
    """Encoder and decoder that uses the vocabulary and normalization of a serialized SentencePiece model."""

    def __init__(self, model_proto: bytes):
        model = self._model = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        pieces = {
            model.id_to_piece(piece_id): (piece_id, model.get_score(piece_id))
            for piece_id in regular_ids
        }
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._byte_ids = {
            int(model.id_to_piece(piece_id)[1:-1], 16): piece_id
            for piece_id in filter(model.is_byte, piece_ids)
        }

        # Integer scores indicate a BPE model, whose scores are merge ranks.
        if all(score.is_integer() for score in self._scores.values()):
            unscored_pieces = {
                piece: (piece_id, 0.0) for piece, (piece_id, _) in pieces.items()
            }
            self._viterbi = StreamingViterbi(
                unscored_pieces, self._fallback, BoundedCache(self._survives_merging)
            )
        else:
            self._viterbi = StreamingViterbi(pieces, self._fallback)
        # If no piece crosses a word boundary, all paths converge between words, so ids can be cached per word.
        self._word = next(
            pattern
            for pattern in map(re.compile, _WORD_PATTERNS)
            if all(map(pattern.fullmatch, pieces))
        )
        self._words = BoundedCache(
            lambda word: array("i", self._viterbi.segment(word)).tobytes()
        )

        id_to_bytes = {
            piece_id: piece.replace(_SPACE_MARKER, " ").encode()
            for piece, (piece_id, _) in pieces.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in self._byte_ids.items()
        }
        id_to_bytes[model.unk_id()] = " ⁇ ".encode()
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in piece_ids],
            pa.large_binary(),
        )
        self._added_prefix = (
            " " if model.normalize("a").startswith(_SPACE_MARKER) else ""
        )

    def encode(self, text: str) -> np.ndarray:
        words = self._word.findall(self._model.normalize(text))
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unk_id()
        ).astype(np.int32)
        piece_bytes = self._spellings.take(valid_ids)
        data = piece_bytes.buffers()[2][: piece_bytes.total_values_length].to_pybytes()
        return data.decode(errors="replace").removeprefix(self._added_prefix)

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        symbols = list("".join(pair))
        get_score = self._scores.get
        neg_inf = -math.inf
        scores = [get_score(left + right, neg_inf) for left, right in pairwise(symbols)]
        while (best_score := max(scores, default=neg_inf)) > neg_inf:
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del scores[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(scores))):
                scores[i] = get_score(symbols[i] + symbols[i + 1], neg_inf)
        return symbols == list(filter(None, pair))

    def _fallback(self, character: str) -> tuple[int, ...]:
        return (
            tuple(map(self._byte_ids.get, character.encode()))
            if self._byte_ids
            else (self._model.unk_id(),)
        )


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each document's full text and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false only when the model itself
    is lossy, e.g. when it treats U+2581 as a space. Null text is treated as empty and produces no ids. Rows are
    processed independently, so null document ids and duplicate rows are preserved. ``model_path`` is a local file
    on the submitting machine.
    """
    get_codec = broadcast_with_worker_cache(
        docs.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def make_encoder() -> ValueFunction:
        codec = get_codec()

        def encode(text: str | None) -> tuple:
            ids = codec.encode(text or "")
            return ids, ids.size, codec.decode(ids) == (text or "")

        return encode

    schema = "ids array<int>, n_tokens bigint, round_trip boolean"
    return map_column(docs.select("doc_id", "text"), "text", schema, make_encoder)


def decode_documents(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``, which is null if ``ids`` is null.

    Control ids decode to an empty string. Null and out-of-vocabulary ids decode to the unknown piece, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = broadcast_with_worker_cache(
        encoded_docs.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def make_decoder() -> ValueFunction:
        codec = get_codec()
        return lambda ids: (None if ids is None else codec.decode(ids),)

    return map_column(
        encoded_docs.select("doc_id", "ids"), "ids", "text string", make_decoder
    )
