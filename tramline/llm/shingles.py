"""Word shingling, MinHash signatures and exact Jaccard similarity."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tramline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The odd number nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Chunk sizes, in shingles, that bound memory usage on very long texts.
_SIGNED_AT_ONCE, _COMPARED_AT_ONCE = 256, 2048


def hash_shingles(text: str | None, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all lowercased word n-grams of length ``shingle_words``.

    Words are split on ASCII whitespace. A shorter text yields one shingle, and a text without words yields none.
    """
    hashes = np.fromiter(
        map(xxh3_64_intdigest, (text or "").lower().encode().split()), np.uint64
    )
    if not hashes.size:
        return hashes
    shingle_words = min(shingle_words, hashes.size)
    shingles = np.zeros(hashes.size - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        shingles = (
            shingles + hashes[offset : offset + shingles.size]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def permutation_multipliers(num_permutations: int) -> np.ndarray:
    """Return odd multipliers that each permute the odd 32-bit integers. They are deterministic across machines."""
    return np.array(
        [xxh3_64_intdigest(str(i).encode()) >> 32 | 1 for i in range(num_permutations)],
        np.uint32,
    )


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature, keeping two bytes of the minimum hash per permutation.

    The fraction of positions at which two signatures match estimates the Jaccard similarity of their sets.
    """
    values = shingles.astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(multipliers.size, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, values.size, _SIGNED_AT_ONCE):
        np.minimum(
            min_hashes,
            (values[start : start + _SIGNED_AT_ONCE, None] * multipliers).min(axis=0),
            out=min_hashes,
        )
    return (min_hashes >> 1).astype("<u2").tobytes()


def jaccard_matrix(
    shingle_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between the sets at indices ``left`` and ``right``.

    Intersections are products of incidence matrices over the shingles that occur more than once. A set's
    similarity to itself is therefore not meaningful.
    """
    sizes = np.array([shingles.size for shingles in shingle_sets])
    all_shingles = np.concatenate(shingle_sets)
    order = all_shingles.argsort()
    adjacent_equal = np.diff(all_shingles[order]) == 0
    equals_previous = np.append(False, adjacent_equal)
    is_shared = equals_previous | np.append(adjacent_equal, False)
    row_indices = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)[
        order[is_shared]
    ]
    col_indices = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((left.size, right.size))
    num_cols = col_indices[-1] + 1 if col_indices.size else 0
    for first_col in range(0, num_cols, _COMPARED_AT_ONCE):
        start, end = col_indices.searchsorted(
            [first_col, first_col + _COMPARED_AT_ONCE]
        )
        incidence = np.zeros(
            (len(shingle_sets), min(_COMPARED_AT_ONCE, num_cols - first_col)),
            np.float32,
        )
        incidence[row_indices[start:end], col_indices[start:end] - first_col] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
