"""Tokenization with the ``tokenizers`` library, made several times faster by encoding each distinct word once."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tramline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bytes that can start a UTF-8 whitespace character. A byte-level tokenizer never merges across a space
# followed by any other byte.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
# Batch sizes balance the library's per-string and per-call overhead against the memory used by each call's results.
_WORDS_PER_STRING, _STRINGS_PER_CALL = 200, 64
# Maximum number of words cached across batches (about 50 MB). Frequent words tend to be seen first.
_KNOWN_WORDS = 1_000_000


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields an empty list."""
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        if self._token_bytes is None:
            return self._encode_each(texts)
        text_offsets, is_word_start = _find_word_boundaries(texts)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        num_cached = len(self._known)
        words = pa.concat_arrays(
            [self._known, _split_at_offsets(texts, word_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_words(pa.concat_arrays([words.dictionary[num_cached:]])),
            ]
        )
        self._known, self._known_ids = (
            words.dictionary[:_KNOWN_WORDS],
            ids[:_KNOWN_WORDS],
        )
        ids_by_word = ids.take(words.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets.searchsorted(text_offsets)),
            ids_by_word.values,
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Encode concatenated words, then split the ids back into words using token byte lengths."""
        word_offsets, is_word_start = _find_word_boundaries(words)
        is_string_start = ~is_word_start[word_offsets] | (
            np.diff(word_offsets, append=0) < 2
        )
        is_string_start[::_WORDS_PER_STRING] = True
        ids = self._encode_each(
            _split_at_offsets(words, word_offsets[is_string_start])
        ).values
        return pa.ListArray.from_arrays(
            self._token_bytes[ids].cumsum().searchsorted(word_offsets, "right"), ids
        )

    def _encode_each(self, texts: pa.LargeStringArray) -> pa.ListArray:
        batches = (
            texts.slice(start, _STRINGS_PER_CALL).to_pylist()
            for start in range(0, len(texts), _STRINGS_PER_CALL)
        )
        encoded = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encoded],
            pa.list_(pa.int32()),
        )


def _find_word_boundaries(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' buffer offsets and a word-start mask covering every byte plus the end position."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    data = np.append(np.frombuffer(data, np.uint8, offsets[-1]), np.zeros(2, np.uint8))
    return offsets, (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]


def _split_at_offsets(
    texts: pa.LargeStringArray, offsets: np.ndarray
) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        offsets.size - 1, pa.py_buffer(offsets), texts.buffers()[2]
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or ``None`` if a word's tokens may depend on adjacent words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"] is not None
        or (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex"),
        )
        != ("ByteLevel", False, True)
        or config["model"]["type"] != "BPE"
        or any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or sum(len(token) == 1 for token in config["model"]["vocab"]) != 256
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        return None
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
